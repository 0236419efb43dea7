SELECT feed_id, snapshot_date, link, updated_at, run_id FROM winning_links
