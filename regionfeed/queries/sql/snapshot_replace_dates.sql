SELECT start_date AS snapshot_date, primary_region, secondary_region, count(*) AS n_lines,
       coalesce(sum(len(messages)), 0)::BIGINT AS n_messages
FROM timeline_chunks
WHERE start_date NOT BETWEEN '20250801' AND '20250807'
GROUP BY ALL
UNION ALL
SELECT start_date, primary_region, secondary_region, 1, count(*)
FROM landed_deliveries
WHERE start_date BETWEEN '20250801' AND '20250807'
GROUP BY start_date, primary_region, secondary_region
