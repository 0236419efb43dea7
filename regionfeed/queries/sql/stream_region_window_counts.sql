SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start, primary_region,
       count(DISTINCT sn) AS n_alerts, count(DISTINCT sn)
           FILTER (emrg_step_nm IN ('긴급', '위급')) AS n_urgent
FROM landed_deliveries
WHERE sn IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
