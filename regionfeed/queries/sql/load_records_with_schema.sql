WITH parsed AS (
    SELECT *,
           CASE json_type(document)
               WHEN 'OBJECT' THEN json_extract(
                   document, ['SN', 'CRT_DT', 'MSG_CN', 'SRC_CD', 'LANG_CD'])
               WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS fields
    FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document
          FROM record_lines)
), judged AS (
    SELECT *,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN fields IS NULL THEN 'malformed'
                WHEN len(fields) <> 5 THEN 'wrong_length'
                WHEN (fields[1] ->> '$') IS NULL THEN 'missing_required'
                WHEN json_type(fields[4]) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(fields[4]) <> 'NULL' AND try_cast(fields[4] ->> '$' AS INT) IS NULL
                  OR json_type(fields[5]) NOT IN ('NULL', 'ARRAY') THEN 'wrong_type'
                ELSE 'loaded' END AS outcome
    FROM parsed
)
SELECT line_id, outcome, loaded[1] ->> '$' AS sn, loaded[2] ->> '$' AS crt_dt,
       loaded[3] ->> '$' AS msg_cn, (loaded[4] ->> '$')::INT AS src_cd,
       CASE WHEN json_type(loaded[5]) = 'ARRAY'
            THEN json_extract_string(loaded[5], '$[*]') END AS lang_cd
FROM (SELECT *, CASE WHEN outcome = 'loaded' THEN fields END AS loaded FROM judged)
