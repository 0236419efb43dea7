WITH ends AS (
    SELECT feed_id, start_date, fetch_id, max(fetched_at) AS seen_at
    FROM api_pages JOIN fetch_stops USING (feed_id, start_date, fetch_id)
    WHERE page_no BETWEEN 1 AND stop_page
    GROUP BY ALL
), seen AS (
    SELECT feed_id, start_date, sn, fetch_id, created_at, seen_at
    FROM fetched_records JOIN ends USING (feed_id, start_date, fetch_id)
    WHERE sn IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, start_date, sn ORDER BY seen_at, fetch_id, created_at) = 1
)
SELECT seen.*, updated_at AS published_at, run_id,
       floor((epoch_us(updated_at) - epoch_us(created_at)) / 1e6)::BIGINT AS lag_seconds,
       CASE WHEN updated_at IS NULL THEN 'unpublished'
            WHEN lag_seconds > 1200 THEN 'late'
            ELSE 'on_time' END AS outcome
FROM seen LEFT JOIN (FROM link_updates WHERE link IS NOT NULL) AS writes
    ON writes.feed_id = seen.feed_id AND snapshot_date = start_date AND updated_at >= seen_at
QUALIFY row_number() OVER (
    PARTITION BY seen.feed_id, start_date, sn ORDER BY updated_at, run_id) = 1
