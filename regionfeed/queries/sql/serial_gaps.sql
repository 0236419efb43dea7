SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
       number - first_missing AS n_missing
FROM (SELECT DISTINCT sn::BIGINT AS number FROM alerts WHERE regexp_full_match(sn, '[0-9]{1,18}'))
QUALIFY n_missing > 0
