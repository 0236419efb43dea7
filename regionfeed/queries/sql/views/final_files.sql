SELECT feed_id, snapshot_date, max(run_id) AS run_id FROM snapshot_lines GROUP BY ALL
