WITH feeds AS (
    SELECT start_date, count(*) FILTER (complete = latest) AS n_feeds_fresh,
           count(*) FILTER (complete < latest) AS n_feeds_stale,
           count(*) FILTER (complete IS NULL) AS n_feeds_missing
    FROM (
        SELECT feed_id, start_date, max(fetch_id) AS latest, max(fetch_id)
                   FILTER (is_complete) AS complete
        FROM fetch_stops
        GROUP BY ALL
    )
    GROUP BY ALL
), records AS (
    SELECT start_date, count(*) AS n_records, count(*) - count(created_at) AS n_quarantined
    FROM fetched_records JOIN latest_complete_fetches USING (feed_id, start_date, fetch_id)
    GROUP BY ALL
), files AS (
    SELECT start_date, count(DISTINCT (primary_region, secondary_region)) AS n_lines,
           count(*) AS n_deliveries
    FROM fetched_deliveries JOIN latest_complete_fetches USING (feed_id, start_date, fetch_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT start_date AS snapshot_date,
       CASE WHEN n_feeds_fresh + n_feeds_stale > 0
            THEN 'https://alerts.example/data/' || snapshot_date || '/file.json' END AS link,
       n_feeds_fresh, n_feeds_stale, n_feeds_missing,
       coalesce(n_records, 0) AS n_records, coalesce(n_quarantined, 0) AS n_quarantined,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_deliveries, 0) AS n_deliveries
FROM feeds LEFT JOIN records USING (start_date) LEFT JOIN files USING (start_date)
