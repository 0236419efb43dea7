-- Every current alert once per distinct region pair.
SELECT DISTINCT primary_region, secondary_region, sn, created_at, msg_cn, emrg_step_nm, dst_se_nm
FROM landed_deliveries
WHERE record_id IN (SELECT record_id FROM current_alerts)
