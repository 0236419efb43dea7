SELECT primary_region, secondary_region,
       row_number() OVER (region
                          ORDER BY created_at NULLS LAST, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST) AS pos,
       count(*) OVER region AS n_messages, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm
FROM landed_deliveries
WINDOW region AS (PARTITION BY primary_region, secondary_region)
