WITH stored AS (
    SELECT start_date, primary_region, secondary_region, sn, crt_dt, msg_cn, emrg_step_nm,
           dst_se_nm, created_at
    FROM chunk_messages
    WHERE sn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_date, primary_region, secondary_region, sn
                               ORDER BY chunk_id DESC, place DESC) = 1
), landed AS (
    SELECT DISTINCT start_date, primary_region, secondary_region, sn, crt_dt, msg_cn, emrg_step_nm,
           dst_se_nm, created_at
    FROM landed_deliveries
    WHERE record_id IN (SELECT record_id FROM newest_records)
), merged AS (
    SELECT *,
           CASE WHEN is_new AND count(*) OVER entry = 1 THEN 'added'
                WHEN count(DISTINCT to_json([crt_dt, msg_cn, emrg_step_nm, dst_se_nm]))
                    OVER entry = 2 THEN 'revised'
                ELSE 'kept' END AS action
    FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM landed)
    WINDOW entry AS (PARTITION BY start_date, primary_region, secondary_region, sn)
    QUALIFY is_new = bool_or(is_new) OVER entry
)
SELECT start_date, primary_region, secondary_region,
       row_number() OVER (PARTITION BY start_date, primary_region, secondary_region
                          ORDER BY created_at NULLS LAST, sn)::INT AS pos,
       sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, action
FROM merged
