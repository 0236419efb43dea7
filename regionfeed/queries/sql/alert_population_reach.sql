WITH reached AS (
    SELECT sn, count(*) AS districts, count(DISTINCT primary_region) AS provinces,
           sum(population) AS residents
    FROM (SELECT DISTINCT sn, district_id FROM alert_pairs JOIN coverage
        USING (primary_region, secondary_region))
    JOIN districts USING (district_id)
    GROUP BY sn
), missed AS (
    SELECT sn, count(*) AS unmatched FROM alert_pairs ANTI JOIN coverage
               USING (primary_region, secondary_region) GROUP BY sn
)
SELECT sn, coalesce(districts, 0)::INT AS n_districts,
       coalesce(provinces, 0)::INT AS n_primary_regions,
       coalesce(residents, 0)::BIGINT AS people, coalesce(unmatched, 0)::INT AS n_unmatched
FROM current_alerts LEFT JOIN reached USING (sn) LEFT JOIN missed USING (sn)
