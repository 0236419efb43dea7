WITH numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY start_date, primary_region
                  ORDER BY secondary_region, created_at NULLS LAST, sn NULLS FIRST,
                           crt_dt NULLS FIRST, msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                           dst_se_nm NULLS FIRST) AS pos
    FROM chunk_messages
    WHERE message IS NOT NULL
), lists AS (
    SELECT start_date, (pos - 1) // 100 + 1 AS page_no, primary_region, secondary_region,
           count(*) AS n_messages,
           to_json(list(json_object('SN', sn, 'CRT_DT', crt_dt, 'MSG_CN', msg_cn,
                                    'EMRG_STEP_NM', emrg_step_nm, 'DST_SE_NM', dst_se_nm)
                        ORDER BY pos)) AS listing
    FROM numbered
    GROUP BY ALL
)
SELECT start_date, page_no, primary_region, sum(n_messages)::BIGINT AS n_messages,
       '{' || to_json(coalesce(primary_region, 'null')) || ':{'
           || string_agg(to_json(secondary_region) || ':' || listing, ',' ORDER BY secondary_region)
           || '}}' AS tree_json
FROM lists
GROUP BY start_date, page_no, primary_region
