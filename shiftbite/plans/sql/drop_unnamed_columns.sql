SELECT * EXCLUDE (unnamed_5)
FROM roster_rows
