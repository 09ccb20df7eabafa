SELECT count(*) AS total_orders, avg(is_workday) AS share_workday
FROM enriched_orders
