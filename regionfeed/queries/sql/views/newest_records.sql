SELECT *, min(landed_at) OVER (PARTITION BY sn) AS first_landed_at
FROM timed_records
WHERE sn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sn ORDER BY landed_at DESC, record_id DESC) = 1
