SELECT feed_id, start_date, fetch_id, page_no, fetched_at, status, payload, stop_reason, is_complete
FROM (SELECT DISTINCT * FROM api_pages) JOIN fetch_stops USING (feed_id, start_date, fetch_id)
WHERE page_no BETWEEN 1 AND last_page
