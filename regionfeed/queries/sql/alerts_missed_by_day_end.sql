SELECT created_at::DATE AS created_day, count(*) AS n_alerts, count(*)
           FILTER (days_late > 0) AS n_missed,
       count(*) FILTER (days_late > 0 AND emrg_step_nm IN ('긴급', '위급')) AS n_missed_urgent,
       n_missed / n_alerts AS missed_share, greatest(max(days_late), 0)::INT AS max_days_late
FROM (SELECT *, first_landed_at::DATE - created_at::DATE AS days_late FROM current_alerts)
GROUP BY created_day
