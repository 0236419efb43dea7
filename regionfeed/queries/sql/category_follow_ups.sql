WITH followed AS (
    SELECT a.dst_se_nm AS first_category, b.dst_se_nm AS next_category,
           count(DISTINCT (a.sn, primary_region, secondary_region)) AS n_followed
    FROM alert_pairs a JOIN alert_pairs b USING (primary_region, secondary_region)
    WHERE a.dst_se_nm <> b.dst_se_nm
      AND b.created_at > a.created_at AND b.created_at <= a.created_at + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT followed.*, n_first, n_followed / n_first AS follow_share
FROM followed
JOIN (SELECT dst_se_nm AS first_category, count(*) AS n_first FROM alert_pairs GROUP BY ALL)
    USING (first_category)
