WITH compared AS (
    SELECT *, row_number() OVER landings = 1 AS is_first,
           list_filter([
               CASE WHEN crt_dt IS DISTINCT FROM lag(crt_dt) OVER landings THEN 'crt_dt' END,
               CASE WHEN msg_cn IS DISTINCT FROM lag(msg_cn) OVER landings THEN 'msg_cn' END,
               CASE WHEN emrg_step_nm IS DISTINCT FROM lag(emrg_step_nm) OVER landings
                   THEN 'emrg_step_nm' END,
               CASE WHEN dst_se_nm IS DISTINCT FROM lag(dst_se_nm) OVER landings
                   THEN 'dst_se_nm' END,
               CASE WHEN rcptn_rgn_nm IS DISTINCT FROM lag(rcptn_rgn_nm) OVER landings
                   THEN 'rcptn_rgn_nm' END
           ], lambda field: field IS NOT NULL) AS differing
    FROM (SELECT DISTINCT * FROM alerts WHERE sn IS NOT NULL)
    WINDOW landings AS (PARTITION BY sn ORDER BY landed_at, record_id)
), versioned AS (
    SELECT *, count(*) FILTER (is_first OR len(differing) > 0)
                  OVER (PARTITION BY sn ORDER BY landed_at, record_id)::INT AS version
    FROM compared
)
SELECT sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, version,
       min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY sn ORDER BY version) AS valid_to,
       count(*) AS n_landings,
       CASE WHEN version = 1 THEN []
           ELSE first(differing ORDER BY landed_at, record_id) END AS changed_fields
FROM versioned
GROUP BY sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm, rcptn_rgn_nm, version
