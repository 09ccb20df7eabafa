SELECT source_no, source_seq, food_cost / nullif(items_count, 0) AS cost_per_item,
       delivery_minutes / nullif(total_paid, 0) AS mins_per_currency
FROM clean_orders
