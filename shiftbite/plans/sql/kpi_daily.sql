SELECT order_date, count(*) AS orders_cnt, coalesce(sum(total_paid), 0) AS total_spend,
       avg(total_paid) AS aov, quantile_cont(delivery_minutes, 0.5) AS median_delivery,
       quantile_cont(delivery_minutes, 0.9) AS p90_delivery, avg(fees_ratio) AS avg_fees_ratio,
       avg(is_late_night) AS late_night_share, avg(is_weekend) AS weekend_share
FROM dated_orders
GROUP BY ALL
