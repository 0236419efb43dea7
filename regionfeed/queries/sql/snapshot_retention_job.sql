WITH listings AS (
    SELECT DISTINCT feed_id, snapshot_date, run_id, to_json([primary_region, secondary_region,
               sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm])::VARCHAR AS listing
    FROM archive_messages
), last_copies AS (
    SELECT feed_id, snapshot_date, run_id, count(*) AS n
    FROM listings AS own
    WHERE NOT EXISTS (
        FROM listings AS later
        WHERE later.feed_id = own.feed_id AND later.snapshot_date = own.snapshot_date
          AND later.listing = own.listing AND later.run_id > own.run_id
    )
    GROUP BY ALL
), files AS (
    SELECT feed_id, snapshot_date, run_id, bool_or(objects IS NULL) AS is_damaged,
           sum(coalesce(strlen(raw_line), 0) + 1)::BIGINT AS n_bytes
    FROM archive_lines
    JOIN (SELECT DISTINCT * FROM snapshot_lines) USING (feed_id, snapshot_date, run_id, line_no)
    GROUP BY ALL
)
SELECT feed_id, snapshot_date, run_id, n_bytes, coalesce(n, 0) AS n_last_copies,
       CASE WHEN run_id = max(run_id) OVER (PARTITION BY feed_id, snapshot_date) THEN 'newest'
            WHEN is_linked THEN 'linked'
            WHEN n > 0 THEN 'last_copy'
            WHEN is_damaged THEN 'damaged'
            ELSE 'expired' END AS action
FROM files
LEFT JOIN last_copies USING (feed_id, snapshot_date, run_id)
LEFT JOIN (SELECT DISTINCT feed_id, snapshot_date, run_id, true AS is_linked FROM link_catalog)
    USING (feed_id, snapshot_date, run_id)
