-- Every district with each region pair that covers it.
SELECT district_id, primary_region, secondary_region FROM districts
UNION SELECT district_id, primary_region, '전체' FROM districts
UNION SELECT district_id, '전체', '전체' FROM districts
