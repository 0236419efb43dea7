WITH fields AS (
    SELECT * EXCLUDE (message), message ->> '$.SN' AS sn, message ->> '$.CRT_DT' AS crt_dt,
           message ->> '$.MSG_CN' AS msg_cn, message ->> '$.EMRG_STEP_NM' AS emrg_step_nm,
           message ->> '$.DST_SE_NM' AS dst_se_nm
    FROM (
        SELECT * EXCLUDE (objects), unnest(objects) AS message,
               generate_subscripts(objects, 1)::INT AS pos
        FROM archive_lines
    )
)
SELECT *,
       CASE WHEN regexp_full_match(crt_dt, '[0-9]{4}(/[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
            THEN try_strptime(crt_dt, '%Y/%m/%d %H:%M:%S') END AS created_at
FROM fields
