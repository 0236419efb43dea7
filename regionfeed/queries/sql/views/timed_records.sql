-- Every landed row with its creation time, which is null if the text is not a valid time.
SELECT *,
       CASE WHEN regexp_full_match(crt_dt, '[0-9]{4}(/[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
            THEN try_strptime(crt_dt, '%Y/%m/%d %H:%M:%S') END AS created_at
FROM alerts
