SELECT shift_type, count(*) AS orders, count(DISTINCT o.subject_id) AS subjects,
       avg(total_paid) AS avg_spend, quantile_cont(mins_since_shift_end, 0.5) AS median_delay,
       quantile_cont(mins_since_shift_end, 0.9) AS p90_delay
FROM last_finished_shift
JOIN dated_orders o USING (source_no, source_seq)
WHERE is_post_shift = 1
GROUP BY ALL
