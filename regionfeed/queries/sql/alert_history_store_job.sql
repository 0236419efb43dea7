WITH gathered AS (
    SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, 'alerts' AS source
    FROM alerts
    UNION SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, 'api_pages'
    FROM page_records
    UNION SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, 'record_lines'
    FROM judged_lines
    WHERE outcome IN ('object', 'array')
)
SELECT * EXCLUDE (source),
       CASE WHEN regexp_full_match(crt_dt, '[0-9]{4}(/[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
            THEN try_strptime(crt_dt, '%Y/%m/%d %H:%M:%S')::DATE END AS created_day,
       list(source ORDER BY source) AS sources
FROM gathered
GROUP BY ALL
