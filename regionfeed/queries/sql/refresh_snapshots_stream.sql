SELECT start_date AS snapshot_date,
       'https://alerts.example/data/' || snapshot_date || '/file.json' AS link,
       row_number() OVER (PARTITION BY start_date ORDER BY primary_region, secondary_region)::INT
           AS line_no,
       primary_region, secondary_region, count(*) AS n_messages,
       list(sn ORDER BY created_at NULLS LAST, sn NULLS FIRST) AS sns
FROM fetched_deliveries JOIN latest_complete_fetches USING (feed_id, start_date, fetch_id)
GROUP BY start_date, primary_region, secondary_region
