SELECT primary_region, secondary_region, dst_se_nm, sn, created_at, lag(sn)
           OVER series AS previous_sn,
       lag(emrg_step_nm) OVER series AS from_level, emrg_step_nm AS to_level,
       date_diff('second', lag(created_at) OVER series, created_at) AS gap_seconds
FROM (SELECT *, list_position(['안내', '긴급', '위급'], emrg_step_nm) AS level FROM alert_pairs)
WHERE dst_se_nm IS NOT NULL AND level IS NOT NULL
WINDOW series AS (PARTITION BY primary_region, secondary_region, dst_se_nm ORDER BY created_at, sn)
QUALIFY level > lag(level) OVER series AND gap_seconds <= 6 * 3600
