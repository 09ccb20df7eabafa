SELECT subject_id, avg(orders) AS avg_orders_per_week
FROM weekly_order_trend
WHERE orders > 0
GROUP BY subject_id
