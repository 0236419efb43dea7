SELECT * FROM backfilled_lines
