SELECT DISTINCT *, count(DISTINCT saved_at) OVER same_day AS saves
FROM saved_shifts
WINDOW same_day AS (PARTITION BY subject_id, shift_date)
QUALIFY saved_at = max(saved_at) OVER same_day
