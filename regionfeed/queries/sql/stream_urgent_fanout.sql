SELECT DISTINCT sn, district_id, d.primary_region, d.secondary_region
FROM landed_deliveries JOIN coverage USING (primary_region, secondary_region) JOIN districts d
    USING (district_id)
WHERE sn IS NOT NULL AND emrg_step_nm IN ('긴급', '위급')
