SELECT start_date, primary_region,
       list(struct_pack(secondary_region, messages) ORDER BY secondary_region) AS children,
       sum(len(messages))::BIGINT AS n_messages
FROM merged_chunks
GROUP BY ALL
