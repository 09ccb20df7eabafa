SELECT * EXCLUDE (saved_at), count(*) AS lines
FROM saved_shifts
GROUP BY ALL
