SELECT day_of_month, measure, count(amount) AS orders, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount, coalesce(sum(amount), 0) AS sum_amount
FROM dated_orders UNPIVOT INCLUDE NULLS (amount FOR measure IN (total_paid, food_cost))
GROUP BY ALL
