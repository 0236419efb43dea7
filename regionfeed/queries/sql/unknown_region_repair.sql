-- By brute force: every unknown name is measured against every known one. levenshtein counts
-- bytes here, so the characters of the two names are first given one-byte stand-ins.
WITH known AS (
    SELECT primary_region, secondary_region FROM coverage UNION SELECT '전체', '전체'
), unknown AS (
    SELECT primary_region, secondary_region, count(DISTINCT (record_id, piece_no)) AS n_deliveries
    FROM landed_deliveries ANTI JOIN known USING (primary_region, secondary_region)
    GROUP BY ALL
), spelled AS (
    SELECT u.*, k.primary_region AS known_primary, k.secondary_region AS known_secondary,
           regexp_extract_all(nfc_normalize(u.primary_region || ' ' || u.secondary_region), '(?s).')
               AS a,
           regexp_extract_all(nfc_normalize(k.primary_region || ' ' || k.secondary_region), '(?s).')
               AS b
    FROM unknown u, known k
), measured AS (
    SELECT *, levenshtein(
               array_to_string(list_transform(a,
                   lambda c: chr(33 + coalesce(list_position(b, c), 0))), ''),
               array_to_string(list_transform(b, lambda c: chr(33 + list_position(b, c))), ''))
                   AS edits
    FROM spelled
)
SELECT primary_region, secondary_region, n_deliveries,
       CASE WHEN edits <= 2 THEN known_primary END AS suggested_primary,
       CASE WHEN edits <= 2 THEN known_secondary END AS suggested_secondary,
       CASE WHEN edits <= 2 THEN edits::INT END AS distance
FROM measured
QUALIFY row_number() OVER (PARTITION BY primary_region, secondary_region ORDER BY edits,
    known_primary, known_secondary) = 1
