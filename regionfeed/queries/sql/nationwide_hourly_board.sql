WITH hours AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_alerts,
           count(*) FILTER (emrg_step_nm IN ('긴급', '위급')) AS n_urgent
    FROM current_alerts
    GROUP BY ALL
), spread AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(DISTINCT primary_region) AS n_regions
    FROM alert_pairs
    GROUP BY ALL
), leaders AS (
    SELECT date_trunc('hour', created_at) AS hour_start, dst_se_nm AS top_category
    FROM current_alerts
    WHERE dst_se_nm IS NOT NULL
    GROUP BY hour_start, top_category
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, top_category) = 1
)
SELECT hour_start, n_alerts, n_urgent, coalesce(n_regions, 0) AS n_primary_regions, top_category,
       sum(n_alerts) OVER (PARTITION BY hour_start::DATE ORDER BY hour_start)::BIGINT
           AS day_running_total
FROM hours LEFT JOIN spread USING (hour_start) LEFT JOIN leaders USING (hour_start)
