SELECT d.subject_id, d.order_date,
       count(*) FILTER (d.order_date - o.order_date < 7) AS orders_7d,
       coalesce(sum(total_paid) FILTER (d.order_date - o.order_date < 7), 0) AS spend_7d,
       count(*) FILTER (d.order_date - o.order_date < 28) AS orders_28d,
       coalesce(sum(total_paid) FILTER (d.order_date - o.order_date < 28), 0) AS spend_28d,
       coalesce(sum(total_paid) FILTER (o.order_date >= date_trunc('month', d.order_date)), 0)
           AS spend_month_to_date
FROM (SELECT DISTINCT subject_id, order_date FROM dated_orders) d
JOIN dated_orders o
  ON o.subject_id = d.subject_id AND o.order_date BETWEEN d.order_date - 31 AND d.order_date
GROUP BY ALL
