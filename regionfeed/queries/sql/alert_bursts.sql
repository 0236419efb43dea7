WITH hours AS (
    SELECT primary_region, date_trunc('hour', created_at) AS hour_start,
           count(DISTINCT sn) AS n_alerts
    FROM alert_pairs
    GROUP BY ALL
)
SELECT h.primary_region, h.hour_start, h.n_alerts, avg(e.n_alerts) AS baseline,
       h.n_alerts / baseline AS ratio
FROM hours h JOIN hours e
  ON e.primary_region = h.primary_region
 AND e.hour_start < h.hour_start AND e.hour_start >= h.hour_start - INTERVAL 168 HOUR
GROUP BY h.primary_region, h.hour_start, h.n_alerts
HAVING h.n_alerts >= 5 AND h.n_alerts * count(*) >= 3 * sum(e.n_alerts)
