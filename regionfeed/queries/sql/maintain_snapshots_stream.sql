WITH kept AS (
    SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, created_at FROM current_alerts
    UNION
    SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, created_at
    FROM timed_records
    WHERE sn IS NULL AND created_at IS NOT NULL
), delivered AS (
    SELECT *, strftime(created_at, '%Y%m%d') AS snapshot_date,
       split_part(piece, ' ', 1) AS primary_region,
       coalesce(string_split(piece, ' ')[2], '전체') AS secondary_region
    FROM (SELECT *, unnest(string_split(trim(rcptn_rgn_nm, ' '), ',')) AS piece FROM kept)
)
SELECT snapshot_date, primary_region, secondary_region,
       row_number() OVER (PARTITION BY snapshot_date, primary_region, secondary_region
                          ORDER BY created_at, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST)::INT AS pos,
       sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm
FROM delivered
