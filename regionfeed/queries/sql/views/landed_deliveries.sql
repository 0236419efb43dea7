-- Every landed row once per piece of its recipient list, keyed by the token rule.
SELECT *,
       split_part(piece, ' ', 1) AS primary_region,
       coalesce(string_split(piece, ' ')[2], '전체') AS secondary_region
FROM (
    SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INT AS piece_no
    FROM (SELECT *, string_split(trim(rcptn_rgn_nm, ' '), ',') AS pieces FROM timed_records)
)
