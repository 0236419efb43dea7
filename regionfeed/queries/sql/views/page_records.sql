-- The objects in the body of every good page.
WITH listed AS (
    SELECT feed_id, start_date, fetch_id, page_no, fetched_at,
           list_filter(json_extract(document, '$.body[*]'), lambda e: json_type(e) = 'OBJECT')
               AS objects
    FROM judged_pages
    WHERE fault IS NULL AND body_type = 'ARRAY'
), fields AS (
    SELECT *, record ->> '$.SN' AS sn, record ->> '$.CRT_DT' AS crt_dt,
           record ->> '$.MSG_CN' AS msg_cn,
           record ->> '$.EMRG_STEP_NM' AS emrg_step_nm, record ->> '$.DST_SE_NM' AS dst_se_nm,
           record ->> '$.RCPTN_RGN_NM' AS rcptn_rgn_nm
    FROM (
        SELECT * EXCLUDE (objects), unnest(objects) AS record,
               generate_subscripts(objects, 1)::INT AS pos
        FROM listed
    )
)
SELECT *,
       CASE WHEN regexp_full_match(crt_dt, '[0-9]{4}(/[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
            THEN try_strptime(crt_dt, '%Y/%m/%d %H:%M:%S') END AS created_at
FROM fields
