SELECT record_id, piece_no, piece AS regions, primary_region, secondary_region, sn, crt_dt, msg_cn,
       emrg_step_nm, dst_se_nm
FROM landed_deliveries
