SELECT primary_region, secondary_region, created_at, sn, msg_cn, emrg_step_nm, dst_se_nm
FROM landed_deliveries
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY primary_region, secondary_region
                           ORDER BY created_at DESC, sn DESC NULLS LAST, landed_at DESC,
                           record_id DESC) = 1
