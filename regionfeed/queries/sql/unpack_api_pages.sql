SELECT feed_id, start_date, fetch_id, page_no, pos, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm,
       rcptn_rgn_nm
FROM page_records
