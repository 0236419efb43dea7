WITH checked AS (
    SELECT *, coalesce(trim(rcptn_rgn_nm, ' ,'), '') = '' AS no_recipient,
           list_filter(string_split(trim(rcptn_rgn_nm, ' '), ','), lambda piece:
               piece = '' OR starts_with(piece, ' ') OR string_split(piece, ' ')[2] = '')
                   AS odd_pieces
    FROM (SELECT DISTINCT * FROM timed_records)
)
SELECT record_id, sn,
       list_filter([
           CASE WHEN created_at IS NULL THEN 'bad_time' END,
           CASE WHEN no_recipient THEN 'no_recipient' END,
           CASE WHEN NOT no_recipient AND len(odd_pieces) > 0 THEN 'empty_region_key' END,
           CASE WHEN coalesce(sn, '') = '' THEN 'no_sn' END,
           CASE WHEN coalesce(trim(msg_cn, ' '), '') = '' THEN 'no_text' END,
           CASE WHEN created_at > landed_at THEN 'future_time' END
       ], lambda problem: problem IS NOT NULL) AS problems,
       created_at IS NOT NULL AND NOT no_recipient AS accepted
FROM checked
