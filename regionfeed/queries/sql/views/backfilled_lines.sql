-- The lines of the snapshots of all landed records.
WITH kept AS (
    (SELECT start_date, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, created_at
     FROM timed_records
     WHERE sn IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY start_date, sn ORDER BY landed_at DESC,
         record_id DESC) = 1)
    UNION
    SELECT start_date, sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, created_at
    FROM timed_records
    WHERE sn IS NULL
), delivered AS (
    SELECT *, start_date AS snapshot_date,
       split_part(piece, ' ', 1) AS primary_region,
       coalesce(string_split(piece, ' ')[2], '전체') AS secondary_region
    FROM (SELECT *, unnest(string_split(trim(rcptn_rgn_nm, ' '), ',')) AS piece FROM kept)
)
SELECT snapshot_date, 'https://alerts.example/data/' || snapshot_date || '/file.json' AS link,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY primary_region, secondary_region)::INT
           AS line_no,
       primary_region, secondary_region, count(*) AS n_messages,
       list(sn ORDER BY created_at NULLS LAST, sn NULLS FIRST) AS sns
FROM delivered
GROUP BY snapshot_date, primary_region, secondary_region
