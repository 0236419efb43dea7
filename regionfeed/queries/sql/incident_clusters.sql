-- Linking each alert to the one before it in its region connects the same alerts as linking all
-- that are close. The smallest serial number then spreads along the links until nothing changes.
WITH RECURSIVE steps AS (
    SELECT sn, lag(sn) OVER series AS other
    FROM alert_pairs
    WHERE dst_se_nm IS NOT NULL
    WINDOW series AS (PARTITION BY primary_region, secondary_region, dst_se_nm ORDER BY created_at,
        sn)
    QUALIFY created_at <= lag(created_at) OVER series + INTERVAL 60 MINUTE
), links AS (
    SELECT sn, other FROM steps UNION SELECT other, sn FROM steps
), labels(sn, incident_id) USING KEY (sn) AS (
    SELECT sn, sn FROM current_alerts
    UNION ALL
    SELECT known.sn, min(changed.incident_id)
    FROM labels changed
    JOIN links ON links.sn = changed.sn
    JOIN recurring.labels known ON known.sn = links.other
    WHERE changed.incident_id < known.incident_id
    GROUP BY known.sn
)
SELECT sn, incident_id, count(*) OVER incident AS n_alerts,
       min(created_at) OVER incident AS started_at, max(created_at) OVER incident AS ended_at
FROM labels JOIN current_alerts USING (sn)
WINDOW incident AS (PARTITION BY incident_id)
