SELECT feed_id, start_date, fetch_id, stop_reason, stop_page,
       (SELECT count(*) FROM fetched_records r
        WHERE (r.feed_id, r.start_date, r.fetch_id) = (s.feed_id, s.start_date, s.fetch_id))
            AS n_records,
       (SELECT count(*) FROM judged_pages p
        WHERE (p.feed_id, p.start_date, p.fetch_id) = (s.feed_id, s.start_date, s.fetch_id)
          AND p.page_no > s.stop_page) AS n_pages_ignored,
       is_complete
FROM fetch_stops s
