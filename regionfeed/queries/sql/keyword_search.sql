WITH counted AS (
    SELECT *, len(string_split(text, '대피')) - 1 AS n_korean,
           len(string_split(text, 'shelter')) - 1 AS n_english
    FROM (SELECT *, translate(nfc_normalize(msg_cn), 'SHELTR', 'sheltr') AS text
        FROM current_alerts)
), regions AS (
    SELECT sn, list_sort(list(DISTINCT primary_region)) AS provinces FROM alert_pairs GROUP BY sn
)
SELECT sn, created_at,
       list_concat(CASE WHEN n_korean > 0 THEN ['대피'] END, CASE WHEN n_english > 0
           THEN ['shelter'] END)
           AS matched_terms,
       (n_korean + n_english)::INT AS n_hits, coalesce(provinces, []) AS primary_regions
FROM counted LEFT JOIN regions USING (sn)
WHERE n_hits > 0
