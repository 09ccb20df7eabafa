SELECT restaurant, count(*) AS orders, coalesce(sum(total_paid), 0) AS spend,
       row_number() OVER (ORDER BY count(*) DESC, restaurant) AS place
FROM named_orders
GROUP BY restaurant
