SELECT coalesce(platform, 'All') AS platform, count(*) AS orders,
       coalesce(sum(total_paid), 0) AS spend, avg(total_paid) AS aov,
       quantile_cont(delivery_minutes, 0.5) AS median_delivery,
       count(*) / (SELECT count(*) FROM named_orders) AS order_share
FROM named_orders o
GROUP BY ROLLUP (o.platform)
