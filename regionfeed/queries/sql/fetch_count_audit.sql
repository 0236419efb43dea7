WITH totals AS (
    SELECT feed_id, start_date, fetch_id, arg_min(p.total_count, page_no) AS first_total,
           arg_max(p.total_count, page_no) AS last_total, count(DISTINCT p.total_count) AS n_totals
    FROM judged_pages p JOIN fetch_stops USING (feed_id, start_date, fetch_id)
    WHERE is_complete AND page_no BETWEEN 1 AND last_page
    GROUP BY ALL
), counted AS (
    SELECT feed_id, start_date, fetch_id, first_total, last_total, n_totals,
           count(pos) AS n_records, count(sn) - count(DISTINCT sn) AS n_repeated
    FROM totals LEFT JOIN fetched_records USING (feed_id, start_date, fetch_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_totals), last_total - (n_records - n_repeated) AS shortfall,
       n_totals = 1 AND n_repeated = 0 AND shortfall = 0 AS consistent
FROM counted
