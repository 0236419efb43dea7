SELECT snapshot_date, primary_region, secondary_region, count(DISTINCT feed_id)
           OVER region AS n_feeds,
       count(*) OVER region AS n_messages, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm
FROM archive_messages JOIN link_catalog USING (feed_id, snapshot_date, run_id)
WHERE link IS NOT NULL AND created_at IS NOT NULL
WINDOW region AS (PARTITION BY snapshot_date, primary_region, secondary_region)
QUALIFY row_number() OVER (region
                          ORDER BY created_at, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST) = n_messages
