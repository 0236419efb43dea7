SELECT snapshot_month, primary_region, secondary_region,
       row_number() OVER (PARTITION BY snapshot_month, primary_region, secondary_region
                          ORDER BY created_at NULLS LAST, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST) AS pos,
       sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, first_date
FROM (
    SELECT snapshot_date[:6] AS snapshot_month, primary_region, secondary_region,
           sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, created_at, min(snapshot_date) AS first_date
    FROM archive_messages JOIN final_files USING (feed_id, snapshot_date, run_id)
    GROUP BY ALL
)
