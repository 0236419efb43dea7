WITH typed AS (
    SELECT feed_id, start_date, field_name,
           CASE json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM page_records)
)
SELECT field_name, json_type, count(*) AS n_records, count(DISTINCT feed_id) AS n_feeds,
       min(start_date) AS first_date, max(start_date) AS last_date,
       field_name IN ('SN', 'CRT_DT', 'MSG_CN', 'EMRG_STEP_NM', 'DST_SE_NM', 'RCPTN_RGN_NM')
           AND json_type IN ('string', 'null') AS expected
FROM typed
GROUP BY field_name, json_type
