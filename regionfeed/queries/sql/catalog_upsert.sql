SELECT feed_id, snapshot_date, link, updated_at, run_id,
       CASE WHEN is_stored THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS action
FROM winning_links
