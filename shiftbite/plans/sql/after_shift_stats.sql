SELECT count(*) AS after_shift_orders,
       quantile_cont(mins_after_shift_end, 0.5) AS median_mins_after,
       quantile_cont(mins_after_shift_end, 0.9) AS p90_mins_after
FROM enriched_orders
WHERE mins_after_shift_end >= 0
