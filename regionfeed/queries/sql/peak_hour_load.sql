SELECT primary_region, secondary_region, created_at AS peak_start, peak_alerts, n_alerts
FROM (
    SELECT *, count(*) OVER region AS n_alerts,
           count(*) OVER (region ORDER BY created_at
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING)
                              AS peak_alerts
    FROM alert_pairs
    WINDOW region AS (PARTITION BY primary_region, secondary_region)
)
QUALIFY row_number() OVER (PARTITION BY primary_region, secondary_region ORDER BY peak_alerts DESC,
    created_at) = 1
