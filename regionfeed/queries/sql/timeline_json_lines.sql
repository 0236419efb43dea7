-- Merging an object into an empty one drops its null fields.
SELECT chunk_id, json_data, json_object('json_data', json_data)::VARCHAR AS wrapped_line
FROM (
    SELECT chunk_id,
           json_merge_patch('{}', json_object(
               'primary_region', primary_region,
               'secondary_region', secondary_region,
               'data', list_transform(messages, lambda m: CASE WHEN m IS NOT NULL THEN
                   json_merge_patch('{}', json_object(
                       'SN', m.sn, 'CRT_DT', m.crt_dt, 'MSG_CN', m.msg_cn,
                       'EMRG_STEP_NM', m.emrg_step_nm, 'DST_SE_NM', m.dst_se_nm)) END)
           ))::VARCHAR AS json_data
    FROM timeline_chunks
)
