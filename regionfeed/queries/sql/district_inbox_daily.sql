SELECT district_id, created_at::DATE AS created_day, count(DISTINCT sn) AS n_alerts,
       count(DISTINCT sn) FILTER (
           a.primary_region = d.primary_region AND a.secondary_region = d.secondary_region
       ) AS n_direct,
       n_alerts - n_direct AS n_inherited,
       count(DISTINCT sn) FILTER (emrg_step_nm IN ('긴급', '위급')) AS n_urgent
FROM alert_pairs a
JOIN coverage USING (primary_region, secondary_region)
JOIN districts d USING (district_id)
GROUP BY district_id, created_day
