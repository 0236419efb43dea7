SELECT strftime(created_at, '%Y%m') AS created_month, dst_se_nm,
       ['secondary', 'primary', NULL, 'nation'][grouping(primary_region, secondary_region) + 1]
           AS area_level,
       primary_region, secondary_region, count(DISTINCT sn) AS n_alerts,
       count(DISTINCT sn) FILTER (emrg_step_nm = '안내') AS n_low,
       count(DISTINCT sn) FILTER (emrg_step_nm = '긴급') AS n_medium,
       count(DISTINCT sn) FILTER (emrg_step_nm = '위급') AS n_high,
       n_alerts - n_low - n_medium - n_high AS n_other
FROM alert_pairs
GROUP BY created_month, dst_se_nm, ROLLUP (primary_region, secondary_region)
