WITH files AS (
    SELECT feed_id, snapshot_date, run_id,
           bool_and(objects IS NOT NULL) AND min(line_no) = 1 AND max(line_no) = count(*) AS intact
    FROM archive_lines
    GROUP BY feed_id, snapshot_date, run_id
), targets AS (
    SELECT feed_id, snapshot_date, max(run_id) FILTER (intact) AS target, true AS has_files
    FROM files
    GROUP BY feed_id, snapshot_date
), joined AS (
    SELECT *, '/data/' || snapshot_date || '/file.json' AS ending
    FROM (SELECT *, true AS has_entry FROM link_catalog)
    FULL JOIN targets USING (feed_id, snapshot_date)
)
SELECT feed_id, snapshot_date,
       CASE WHEN target IS NULL OR ends_with(joined.link, ending) THEN joined.link
            ELSE 'https://alerts.example/' || feed_id || ending END AS link,
       coalesce(target, joined.run_id) AS run_id, joined.run_id AS previous_run_id,
       CASE WHEN has_files IS NULL THEN 'no_file'
            WHEN target IS NULL THEN 'damaged'
            WHEN has_entry IS NULL THEN 'inserted'
            WHEN ends_with(joined.link, ending) AND joined.run_id = target THEN 'kept'
            ELSE 'repaired' END AS action
FROM joined
