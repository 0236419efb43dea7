SELECT record_id, piece_no, path AS regions, split_part(path, ' ', 1) AS primary_region,
       CASE WHEN contains(path, '전체') THEN '전체'
           ELSE substr(path, instr(path, ' ') + 1) END AS secondary_region,
       sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm
FROM (
    SELECT *, regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS path
    FROM landed_deliveries
)
