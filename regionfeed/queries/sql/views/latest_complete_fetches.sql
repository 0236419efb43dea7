SELECT feed_id, start_date, max(fetch_id) AS fetch_id FROM fetch_stops WHERE is_complete
           GROUP BY ALL
