SELECT record_id, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, created_at
FROM timed_records
WHERE created_at >= TIMESTAMP '2025-09-15'
