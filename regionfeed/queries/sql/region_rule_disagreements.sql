SELECT piece, primary_region AS token_primary, secondary_region AS token_secondary,
       split_part(path, ' ', 1) AS path_primary,
       CASE WHEN contains(path, '전체') THEN '전체'
           ELSE substr(path, instr(path, ' ') + 1) END AS path_secondary,
       count(DISTINCT (record_id, piece_no)) AS n_deliveries, count(DISTINCT record_id) AS n_records
FROM (
    SELECT *, regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS path
    FROM landed_deliveries
)
WHERE token_primary <> path_primary OR token_secondary <> path_secondary
GROUP BY ALL
