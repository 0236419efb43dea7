WITH ticks AS (
    SELECT DISTINCT feed_id, start_date, time_bucket(INTERVAL 10 MINUTE, min(fetched_at)) AS tick
    FROM api_pages
    GROUP BY feed_id, start_date, fetch_id
    HAVING strftime(min(fetched_at), '%Y%m%d') = start_date
)
SELECT feed_id, start_date,
       lag(tick) OVER (PARTITION BY feed_id, start_date ORDER BY tick) + INTERVAL 10 MINUTE
           AS first_missed,
       tick AS resumed_at, (date_diff('minute', first_missed, tick) // 10)::INT AS n_missed
FROM ticks
QUALIFY n_missed > 0
