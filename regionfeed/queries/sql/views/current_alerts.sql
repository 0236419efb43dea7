SELECT * FROM newest_records WHERE created_at IS NOT NULL
