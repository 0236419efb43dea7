WITH listings AS (
    SELECT *, coalesce(primary_region, '') AS province, coalesce(secondary_region, '') AS district,
           CASE WHEN sn IS NULL THEN [crt_dt, msg_cn, emrg_step_nm, dst_se_nm] END AS content
    FROM archive_messages
    JOIN (SELECT feed_id, snapshot_date, max(run_id) AS final_run_id
          FROM snapshot_lines GROUP BY ALL) USING (feed_id, snapshot_date)
), alerts_found AS (
    SELECT sn, min(snapshot_date) AS start_date, bool_and(run_id <> final_run_id) AS overwritten,
           last([crt_dt, msg_cn, emrg_step_nm, dst_se_nm]
                ORDER BY snapshot_date, feed_id, run_id, line_no, pos) AS fields,
           list_sort(list(DISTINCT [province, district])) AS pairs
    FROM listings
    GROUP BY sn, content
)
SELECT sn, fields[1] AS crt_dt, fields[2] AS msg_cn, fields[3] AS emrg_step_nm,
       fields[4] AS dst_se_nm,
       array_to_string(list_transform(pairs, lambda p: p[1] || ' ' || p[2]), ',') AS rcptn_rgn_nm,
       start_date, overwritten
FROM alerts_found
