WITH used AS (
    SELECT feed_id, start_date, max(fetch_id) AS fetch_id
    FROM fetch_stops
    ANTI JOIN (FROM fetched_deliveries WHERE created_at IS NULL)
        USING (feed_id, start_date, fetch_id)
    GROUP BY ALL
)
SELECT start_date AS snapshot_date,
       'https://alerts.example/data/' || snapshot_date || '/file.json' AS link,
       dense_rank() OVER (PARTITION BY start_date ORDER BY primary_region, secondary_region)::INT
           AS line_no,
       primary_region, secondary_region,
       row_number() OVER (PARTITION BY start_date, primary_region, secondary_region
                          ORDER BY created_at, sn NULLS FIRST, crt_dt NULLS FIRST,
                                   msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                                   dst_se_nm NULLS FIRST)::INT AS pos,
       sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm
FROM fetched_deliveries JOIN used USING (feed_id, start_date, fetch_id)
