WITH incoming AS (
    SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, fetched_at AS seen_at
    FROM page_records
    WHERE sn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sn ORDER BY fetched_at DESC, fetch_id DESC,
        page_no DESC, pos DESC) = 1
), winners AS (
    SELECT i.*, CASE WHEN s.sn IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming i LEFT JOIN newest_records s ON s.sn = i.sn
    WHERE s.sn IS NULL OR seen_at > landed_at
        AND to_json([i.crt_dt, i.msg_cn, i.emrg_step_nm, i.dst_se_nm, i.rcptn_rgn_nm])
         <> to_json([s.crt_dt, s.msg_cn, s.emrg_step_nm, s.dst_se_nm, s.rcptn_rgn_nm])
)
SELECT * FROM winners
UNION ALL
SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, landed_at, 'kept'
FROM newest_records ANTI JOIN winners USING (sn)
