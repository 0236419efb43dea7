-- Walk each fetch's page numbers from 1 until one is absent or stops it.
WITH walked AS (
    SELECT feed_id, start_date, fetch_id, unnest(range(1, count(*) + 2))::INT AS page_no
    FROM judged_pages
    GROUP BY feed_id, start_date, fetch_id
), stops AS (
    SELECT feed_id, start_date, fetch_id, page_no AS stop_page, total_count,
           CASE WHEN fetched_at IS NULL THEN 'missing_page' ELSE stop_reason END AS reason
    FROM walked LEFT JOIN judged_pages USING (feed_id, start_date, fetch_id, page_no)
)
SELECT feed_id, start_date, fetch_id, stop_page, total_count, reason AS stop_reason,
       reason = 'complete' AS is_complete,
       CASE WHEN reason IN ('complete', 'no_total') THEN stop_page
           ELSE stop_page - 1 END AS last_page
FROM stops
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, fetch_id ORDER BY stop_page) = 1
