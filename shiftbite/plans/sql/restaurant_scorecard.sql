SELECT restaurant, count(*) AS orders, count(DISTINCT subject_id) AS subjects,
       count(DISTINCT subject_id) FILTER (visits > 1) AS repeat_subjects,
       count(*) FILTER (lower(order_status) IN ('failed', 'rejected')) / count(*) AS failed_share,
       quantile_cont(delivery_minutes, 0.5) AS median_delivery,
       quantile_cont(delivery_minutes, 0.9) AS p90_delivery,
       avg(fees_ratio) AS avg_fees_ratio, avg(food_cost / nullif(items_count, 0)) AS avg_cost_per_item
FROM (SELECT *, count(*) OVER (PARTITION BY restaurant, subject_id) AS visits FROM named_orders)
GROUP BY ALL
