WITH RECURSIVE links AS (
    SELECT unnest([district_a, district_b]) AS one, unnest([district_b, district_a]) AS other
    FROM district_pairs
    WHERE 10 * n_both >= n_a + n_b - n_both
), reachable(district_id, member) AS (
    SELECT district_id, district_id FROM districts
    UNION
    SELECT district_id, other FROM reachable JOIN links ON one = member
)
SELECT district_id, min(member) AS zone_id, count(*) AS zone_size FROM reachable
           GROUP BY district_id
