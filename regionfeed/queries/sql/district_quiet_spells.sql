SELECT district_id, count(sn) AS n_alerts, max(created_at) AS last_alert_at,
       max(gap) AS longest_gap_seconds,
       first(created_at ORDER BY gap DESC, created_at) FILTER (gap IS NOT NULL) AS gap_started_at
FROM (
    SELECT *, date_diff('second', created_at, lead(created_at)
               OVER (PARTITION BY district_id ORDER BY created_at)) AS gap
    FROM districts LEFT JOIN alert_pairs USING (primary_region, secondary_region)
)
GROUP BY district_id
