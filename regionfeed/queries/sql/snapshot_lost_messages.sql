SELECT feed_id, snapshot_date, primary_region, secondary_region, sn, m.run_id AS last_run_id,
       f.run_id AS final_run_id, crt_dt, msg_cn
FROM archive_messages m JOIN final_files f USING (feed_id, snapshot_date)
WHERE sn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, snapshot_date, primary_region, secondary_region, sn
                           ORDER BY m.run_id DESC, line_no DESC, pos DESC) = 1
    AND m.run_id < f.run_id
