SELECT feed_id, start_date, count(*) AS n_fetches, count(*) FILTER (is_complete) AS n_complete,
       max(fetch_id) AS latest_fetch_id, any_value(last_complete) AS last_complete_fetch_id,
       any_value(total_count) FILTER (fetch_id = last_complete) AS total_count,
       count(*) FILTER (last_complete IS NULL OR fetch_id > last_complete) AS n_incomplete_since,
       n_incomplete_since > 0 AS needs_refetch
FROM (
    SELECT *, max(fetch_id) FILTER (is_complete)
               OVER (PARTITION BY feed_id, start_date) AS last_complete
    FROM fetch_stops
)
GROUP BY feed_id, start_date
