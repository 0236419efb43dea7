WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER series + INTERVAL 60 MINUTE AS after_pause
    FROM alert_pairs
    WINDOW series AS (PARTITION BY primary_region, secondary_region, dst_se_nm ORDER BY created_at,
        sn)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER series AS episode
    FROM paused
    WINDOW series AS (PARTITION BY primary_region, secondary_region, dst_se_nm ORDER BY created_at,
        sn)
)
SELECT primary_region, secondary_region, dst_se_nm, min(created_at) AS started_at,
       max(created_at) AS ended_at,
       first(sn ORDER BY created_at, sn) AS first_sn, last(sn ORDER BY created_at, sn) AS last_sn,
       count(*) AS n_alerts,
       ['안내', '긴급', '위급'][max(list_position(['안내', '긴급', '위급'], emrg_step_nm))] AS top_level
FROM numbered
GROUP BY primary_region, secondary_region, dst_se_nm, episode
