SELECT coalesce(sum(len(messages)), 0)::BIGINT AS total FROM timeline_chunks
