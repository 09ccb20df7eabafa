SELECT * EXCLUDE (saved_at)
FROM roster_lines
