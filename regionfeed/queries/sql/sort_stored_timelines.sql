SELECT chunk_id, start_date, primary_region, secondary_region,
       coalesce(in_order, messages) AS messages, coalesce(n_invalid, 0)::INT AS n_invalid
FROM timeline_chunks LEFT JOIN (
    SELECT chunk_id,
           list(message
                ORDER BY message IS NULL, created_at NULLS LAST, sn NULLS FIRST, crt_dt NULLS FIRST,
                         msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                         dst_se_nm NULLS FIRST) AS in_order,
           count(*) FILTER (message IS NOT NULL AND created_at IS NULL) AS n_invalid
    FROM chunk_messages
    GROUP BY chunk_id
) USING (chunk_id)
