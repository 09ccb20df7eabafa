WITH days AS (
    SELECT subject_id, shift_date AS order_date, bool_or(shift_end_dt IS NULL) AS unusable
    FROM shift_intervals
    GROUP BY ALL
), reasons AS (
    SELECT subject_id,
           CASE WHEN shift_type = 'day off' THEN 'day_off'
                WHEN shift_type IS NOT NULL THEN 'in_shift'
                WHEN subject_id NOT IN (SELECT subject_id FROM shift_intervals) THEN 'no_roster'
                WHEN unusable IS NULL THEN 'date_not_rostered'
                WHEN unusable THEN 'unusable_clocks'
                ELSE 'outside_shift' END AS reason
    FROM enriched_orders
    LEFT JOIN days USING (subject_id, order_date)
)
SELECT subject_id, reason, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY subject_id) AS order_share
FROM reasons
GROUP BY subject_id, reason
