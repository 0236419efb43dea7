-- Every element of every stored list, null elements too.
SELECT *, message.sn, message.crt_dt, message.msg_cn, message.emrg_step_nm, message.dst_se_nm,
       CASE WHEN regexp_full_match(message.crt_dt,
           '[0-9]{4}(/[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
            THEN try_strptime(message.crt_dt, '%Y/%m/%d %H:%M:%S') END AS created_at
FROM (
    SELECT * EXCLUDE (messages), unnest(messages) AS message,
           generate_subscripts(messages, 1) AS place
    FROM timeline_chunks
)
