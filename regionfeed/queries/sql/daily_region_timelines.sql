SELECT start_date, primary_region, secondary_region, (pos - 1) // 100 + 1 AS page_no,
       (n_messages + 99) // 100 AS n_pages,
       list(struct_pack(sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm) ORDER BY pos) AS messages
FROM (
    SELECT *, count(*) OVER region AS n_messages,
           row_number() OVER (region
                          ORDER BY created_at NULLS LAST, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST) AS pos
    FROM landed_deliveries
    WINDOW region AS (PARTITION BY start_date, primary_region, secondary_region)
)
GROUP BY ALL
