SELECT f.subject_id,
       CASE WHEN f.shift_type <> 'day off' THEN 'in_shift'
            WHEN is_post_shift = 1 THEN 'post_shift'
            WHEN f.shift_type = 'day off' THEN 'day_off'
            ELSE 'other' END AS context,
       count(*) AS orders, count(rice_ratio) AS scored_orders,
       avg((rice_ratio + fried_ratio + soup_ratio) / 3) AS comfort_score
FROM food_context f
JOIN last_finished_shift USING (source_no, source_seq)
GROUP BY ALL
