SELECT * EXCLUDE (created_at) FROM archive_messages
