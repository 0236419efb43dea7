SELECT feed_id, snapshot_date, row_number() OVER writes::INT AS version, run_id, link,
       updated_at AS valid_from, lead(updated_at) OVER writes AS valid_to,
       coalesce(valid_to > updated_at + INTERVAL 20 MINUTE, false) AS overdue,
       version > 1 AND link IS DISTINCT FROM lag(link) OVER writes AS link_changed
FROM (SELECT DISTINCT * FROM link_updates)
WINDOW writes AS (PARTITION BY feed_id, snapshot_date ORDER BY updated_at, run_id)
