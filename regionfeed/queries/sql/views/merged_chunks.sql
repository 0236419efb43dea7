-- The non-null messages of all chunks of a date and region pair, in time order.
SELECT chunks.*, coalesce(listed.messages, []) AS messages
FROM (SELECT DISTINCT start_date, primary_region, secondary_region FROM timeline_chunks) chunks
LEFT JOIN (
    SELECT start_date, primary_region, secondary_region,
           list(message
                ORDER BY created_at NULLS LAST, sn NULLS FIRST, crt_dt NULLS FIRST,
                         msg_cn NULLS FIRST, emrg_step_nm NULLS FIRST,
                         dst_se_nm NULLS FIRST) AS messages
    FROM chunk_messages
    WHERE message IS NOT NULL
    GROUP BY ALL
) listed
  ON listed.start_date = chunks.start_date
 AND listed.primary_region IS NOT DISTINCT FROM chunks.primary_region
 AND listed.secondary_region = chunks.secondary_region
