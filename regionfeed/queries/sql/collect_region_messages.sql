SELECT start_date, primary_region, secondary_region,
       row_number() OVER (PARTITION BY start_date ORDER BY primary_region, secondary_region)::INT
           AS region_no,
       list(struct_pack(sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm)
            ORDER BY sn NULLS FIRST, crt_dt NULLS FIRST, msg_cn NULLS FIRST,
                     emrg_step_nm NULLS FIRST, dst_se_nm NULLS FIRST) AS messages
FROM landed_deliveries
GROUP BY start_date, primary_region, secondary_region
