-- Every distinct page with its fault, if it failed, and the reason why it would stop its fetch.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM (SELECT DISTINCT * FROM api_pages)
), typed AS (
    SELECT *,
           coalesce(json_type(document, '$.body'), 'NULL') AS body_type,
           coalesce(json_type(document, '$.totalCount'), 'NULL') AS total_type
    FROM parsed
), faulted AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                  OR total_type NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                      THEN 'bad_payload' END AS fault,
           try_cast(document ->> '$.totalCount' AS BIGINT) AS total_count
    FROM typed
)
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN body_type = 'NULL' THEN 'no_body'
            WHEN total_type = 'NULL' THEN 'no_total'
            WHEN page_no::BIGINT * 30 >= total_count THEN 'complete' END AS stop_reason
FROM faulted
