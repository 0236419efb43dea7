SELECT *, bool_or(is_stored) OVER entry AS was_stored
FROM (
    SELECT *, true AS is_stored FROM link_catalog
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM link_updates
)
WINDOW entry AS (PARTITION BY feed_id, snapshot_date)
QUALIFY row_number() OVER (entry ORDER BY updated_at DESC NULLS LAST, run_id DESC NULLS LAST,
    is_stored DESC) = 1
