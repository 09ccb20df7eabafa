SELECT platform, order_date, count(*) AS orders_cnt, coalesce(sum(total_paid), 0) AS total_spend,
       avg(total_paid) AS aov, avg(fees_ratio) AS avg_fees_ratio,
       avg(is_late_night) AS late_night_share,
       count(*) FILTER (exported_at::DATE - order_date > 30) AS late_arrivals
FROM dated_orders
GROUP BY ALL
