WITH paths AS (
    SELECT *, regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS path
    FROM fetched_deliveries
    JOIN (SELECT feed_id, start_date, max(fetch_id) AS fetch_id FROM api_pages GROUP BY ALL)
        USING (feed_id, start_date, fetch_id)
), branches AS (
    SELECT start_date, split_part(path, ' ', 1) AS province,
           CASE WHEN contains(path, '전체') THEN '전체'
               ELSE substr(path, instr(path, ' ') + 1) END AS district,
           count(*) AS n,
           string_agg(json_object('SN', sn, 'CRT_DT', crt_dt, 'MSG_CN', msg_cn,
                       'EMRG_STEP_NM', emrg_step_nm, 'DST_SE_NM', dst_se_nm),
                      ',' ORDER BY created_at NULLS LAST, feed_id, page_no, pos) AS listing
    FROM paths
    GROUP BY ALL
)
SELECT start_date, province AS primary_region,
       '{' || to_json(province) || ':{'
           || string_agg(to_json(district) || ':[' || listing || ']', ',' ORDER BY district)
           || '}}' AS tree_json,
       sum(n)::BIGINT AS n_deliveries, sum(sum(n))
           OVER (PARTITION BY start_date)::BIGINT AS date_total
FROM branches
GROUP BY start_date, province
