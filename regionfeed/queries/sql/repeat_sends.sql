SELECT primary_region, secondary_region, sn, created_at, lag(sn) OVER series AS previous_sn,
       date_diff('second', lag(created_at) OVER series, created_at) AS gap_seconds
FROM (
    SELECT *, trim(regexp_replace(nfc_normalize(msg_cn), '[ \t\r\n]+', ' ', 'g'), ' ') AS text
               FROM alert_pairs
)
WHERE text <> ''
WINDOW series AS (PARTITION BY primary_region, secondary_region, text ORDER BY created_at, sn)
QUALIFY gap_seconds <= 3600
