SELECT * FROM judged_lines
