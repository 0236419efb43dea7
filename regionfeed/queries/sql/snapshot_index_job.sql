SELECT snapshot_date, feed_id, run_id, line_no, primary_region, secondary_region,
       len(objects) AS n_messages,
       (sum(strlen(raw_line) + 1) OVER (PARTITION BY snapshot_date ORDER BY feed_id, line_no)
           - strlen(raw_line) - 1)::BIGINT AS byte_offset,
       strlen(raw_line) AS byte_length, sha256(raw_line) AS line_sha256
FROM archive_lines
JOIN final_files USING (feed_id, snapshot_date, run_id)
JOIN (SELECT DISTINCT * FROM snapshot_lines) USING (feed_id, snapshot_date, run_id, line_no)
WHERE objects IS NOT NULL
