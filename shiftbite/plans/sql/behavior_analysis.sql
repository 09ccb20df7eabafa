SELECT o.subject_id,
       count(*) / count(DISTINCT order_date - weekday) AS avg_orders_per_week,
       avg((order_hour BETWEEN 18 AND 21)::INT) AS dinner_share,
       avg(is_late_night) AS late_night_share,
       avg(repurchase_gap_days) AS avg_repurchase_gap_days,
       avg(food_cost / nullif(items_count, 0)) AS avg_cost_per_item,
       avg(fees_ratio) AS avg_fees_ratio,
       avg(delivery_minutes / nullif(total_paid, 0)) AS avg_mins_per_currency
FROM dated_orders o
JOIN repurchase_gaps USING (source_no, source_seq)
GROUP BY ALL
