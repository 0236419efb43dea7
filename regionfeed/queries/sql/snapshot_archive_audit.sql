WITH lines AS (
    SELECT feed_id, snapshot_date, run_id, count(*) AS n_lines,
           count(*) - count(objects) AS n_unreadable,
           count(objects) - count(DISTINCT to_json([primary_region, secondary_region]))
               FILTER (objects IS NOT NULL)
               AS n_repeated_pairs
    FROM archive_lines
    GROUP BY ALL
), stepped AS (
    SELECT *, created_at < lag(created_at IGNORE NULLS)
                  OVER (PARTITION BY feed_id, snapshot_date, run_id, line_no ORDER BY pos)
                      AS goes_back
    FROM archive_messages
), messages AS (
    SELECT feed_id, snapshot_date, run_id, count(*) AS listed,
           count(*) - count(created_at) AS bad_time,
           count(*) FILTER (strftime(created_at, '%Y%m%d') <> snapshot_date) AS other_day,
           count(DISTINCT line_no) FILTER (goes_back) AS unsorted
    FROM stepped
    GROUP BY ALL
)
SELECT lines.*, coalesce(listed, 0) AS n_messages, coalesce(bad_time, 0) AS n_bad_time,
       coalesce(other_day, 0) AS n_other_day, coalesce(unsorted, 0) AS n_unsorted,
       n_unreadable + n_repeated_pairs + n_bad_time + n_unsorted = 0 AS sound
FROM lines LEFT JOIN messages USING (feed_id, snapshot_date, run_id)
