SELECT primary_region, secondary_region,
       row_number() OVER (PARTITION BY primary_region, secondary_region ORDER BY created_at DESC,
           sn DESC)::INT AS recency,
       sn, created_at, msg_cn, emrg_step_nm, dst_se_nm
FROM alert_pairs
QUALIFY recency <= 10
