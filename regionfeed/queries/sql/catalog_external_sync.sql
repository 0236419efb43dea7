SELECT feed_id, snapshot_date, link, updated_at, run_id
FROM link_updates
QUALIFY row_number() OVER (PARTITION BY feed_id, snapshot_date ORDER BY updated_at DESC,
    run_id DESC) = 1
