SELECT fetched_at::DATE AS fetch_day, count(DISTINCT feed_id) AS n_feeds,
       count(DISTINCT fetch_id) AS n_fetches, count(*) AS n_pages,
       count(*) FILTER (fault = 'no_response') AS n_no_response,
       count(*) FILTER (fault = 'http_error') AS n_http_error,
       count(*) FILTER (fault = 'bad_payload') AS n_bad_payload,
       count(*) FILTER (fault IS NULL AND body_type <> 'ARRAY') AS n_bad_body,
       (n_no_response + n_http_error + n_bad_payload + n_bad_body) / n_pages AS failure_rate
FROM judged_pages
GROUP BY fetch_day
