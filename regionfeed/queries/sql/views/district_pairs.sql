WITH named AS (SELECT sn, district_id FROM alert_pairs JOIN districts
    USING (primary_region, secondary_region)),
totals AS (SELECT district_id, count(*) AS n FROM named GROUP BY ALL),
together AS (
    SELECT a.district_id AS district_a, b.district_id AS district_b, count(*) AS n_both
    FROM named a JOIN named b ON a.sn = b.sn AND a.district_id < b.district_id
    GROUP BY ALL
)
SELECT together.*, a.n AS n_a, b.n AS n_b
FROM together
JOIN totals a ON a.district_id = district_a
JOIN totals b ON b.district_id = district_b
