WITH calendar AS (
    SELECT feed_id, strftime(unnest(generate_series(
               strptime(min(snapshot_date), '%Y%m%d'), strptime(max(snapshot_date), '%Y%m%d'),
               INTERVAL 1 DAY
           )), '%Y%m%d') AS snapshot_date
    FROM link_catalog
    GROUP BY feed_id
), entries AS (
    SELECT *, true AS is_listed, regexp_extract(link, '/data/([0-9]{8})/file\.json$', 1) AS digits
    FROM link_catalog
)
SELECT feed_id, snapshot_date,
       CASE WHEN is_listed IS NULL THEN 'missing_entry' WHEN link IS NULL THEN 'null_link'
            WHEN digits = '' THEN 'bad_link' WHEN digits <> snapshot_date
                THEN 'wrong_date' END AS problem,
       link, CASE WHEN problem = 'wrong_date' THEN digits END AS link_date
FROM calendar LEFT JOIN entries USING (feed_id, snapshot_date)
WHERE problem IS NOT NULL
