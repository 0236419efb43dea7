-- Every distinct snapshot line; objects is null if the line is unreadable.
WITH unwrapped AS (
    SELECT *, CASE WHEN json_type(wrapper, '$.json_data') = 'VARCHAR'
               THEN wrapper ->> '$.json_data' END AS text
    FROM (
        SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS wrapper
        FROM (SELECT DISTINCT * FROM snapshot_lines)
    )
)
SELECT feed_id, snapshot_date, run_id, line_no,
       document ->> '$.primary_region' AS primary_region,
       document ->> '$.secondary_region' AS secondary_region,
       CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN list_filter(json_extract(document, '$.data[*]'),
                lambda e: json_type(e) = 'OBJECT') END AS objects
FROM (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS document FROM unwrapped)
