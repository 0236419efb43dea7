-- The records of every fetch up to its first stop.
SELECT page_records.*
FROM page_records JOIN fetch_stops USING (feed_id, start_date, fetch_id)
WHERE page_no BETWEEN 1 AND last_page
