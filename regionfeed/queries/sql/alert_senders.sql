WITH signed AS (
    SELECT sn, record_id,
           nfc_normalize(regexp_extract_all(msg_cn, '^[^\[]*\[([^\]]*)\]', 1)[1]) AS sender
    FROM newest_records
), authorities AS (
    SELECT primary_region AS sender, primary_region, NULL::BIGINT AS district_id FROM districts
    UNION SELECT secondary_region || '청', primary_region, district_id FROM districts
), candidates AS (
    SELECT *, count(*) OVER (PARTITION BY sn) AS n_named FROM signed JOIN authorities USING (sender)
), resolved AS (
    SELECT sn, record_id, primary_region, district_id
    FROM candidates
    LEFT JOIN (SELECT DISTINCT record_id, primary_region, true AS hit FROM landed_deliveries)
        USING (record_id, primary_region)
    WHERE n_named = 1 OR hit
    QUALIFY count(*) OVER (PARTITION BY sn) = 1
), reached AS (
    SELECT DISTINCT record_id, district_id AS reached_id, districts.primary_region AS province
    FROM (SELECT record_id, district_id
        FROM landed_deliveries JOIN coverage USING (primary_region, secondary_region))
    JOIN districts USING (district_id)
), measured AS (
    SELECT sn, primary_region, district_id,
           count(*) FILTER (coalesce(reached_id <> district_id, province <> primary_region))
               AS n_outside
    FROM resolved LEFT JOIN reached USING (record_id)
    GROUP BY ALL
)
SELECT sn, sender,
       CASE WHEN sender IS NULL THEN 'no_sender'
            WHEN sn NOT IN (SELECT sn FROM candidates) THEN 'unknown'
            WHEN n_outside IS NOT NULL THEN 'resolved'
            ELSE 'ambiguous' END AS outcome,
       primary_region, district_id, n_outside
FROM signed LEFT JOIN measured USING (sn)
