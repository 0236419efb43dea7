WITH steps AS (
    SELECT feed_id, start_date, fetch_id,
           lag(fetch_id) OVER (PARTITION BY feed_id, start_date ORDER BY fetch_id)
               AS previous_fetch_id
    FROM fetch_stops
    WHERE is_complete
    QUALIFY previous_fetch_id IS NOT NULL
), listed AS (
    SELECT feed_id, start_date, fetch_id, sn,
           to_json([crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm]) AS content
    FROM fetched_records
    WHERE sn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, fetch_id, sn ORDER BY page_no DESC,
        pos DESC) = 1
), now_listed AS (
    SELECT * FROM steps JOIN listed USING (feed_id, start_date, fetch_id)
), was_listed AS (
    SELECT steps.*, sn, content
    FROM steps JOIN listed
      ON listed.feed_id = steps.feed_id AND listed.start_date = steps.start_date
     AND listed.fetch_id = previous_fetch_id
)
SELECT feed_id, start_date, fetch_id, previous_fetch_id, sn,
       CASE WHEN w.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'withdrawn'
           ELSE 'revised' END AS change
FROM now_listed n FULL JOIN was_listed w
    USING (feed_id, start_date, fetch_id, previous_fetch_id, sn)
WHERE n.content IS DISTINCT FROM w.content
