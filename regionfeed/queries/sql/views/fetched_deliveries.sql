SELECT *,
       split_part(piece, ' ', 1) AS primary_region,
       coalesce(string_split(piece, ' ')[2], '전체') AS secondary_region
FROM (SELECT * EXCLUDE (record), unnest(string_split(trim(rcptn_rgn_nm, ' '), ',')) AS piece
    FROM fetched_records)
