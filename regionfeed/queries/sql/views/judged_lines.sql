-- Every landed line with its outcome and alert fields.
WITH judged AS (
    SELECT *,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN json_type(document) = 'OBJECT' THEN 'object'
                WHEN json_array_length(document) = 6 THEN 'array'
                ELSE 'malformed' END AS outcome
    FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document
        FROM record_lines)
)
SELECT line_id, outcome, fields[1] AS sn, fields[2] AS crt_dt, fields[3] AS msg_cn,
       fields[4] AS emrg_step_nm, fields[5] AS dst_se_nm, fields[6] AS rcptn_rgn_nm
FROM (
    SELECT *,
           CASE outcome
               WHEN 'object' THEN json_extract_string(
                   document, ['SN', 'CRT_DT', 'MSG_CN', 'EMRG_STEP_NM', 'DST_SE_NM',
                       'RCPTN_RGN_NM'])
               WHEN 'array' THEN json_extract_string(document, '$[*]') END AS fields
    FROM judged
)
