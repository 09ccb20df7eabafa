-- The orders that have a time, with their place in the pay and rent cycles.
SELECT *,
       (isodow(order_date) - 1)::INT AS weekday,
       (isodow(order_date) = 5)::INT AS is_payday,
       ((isodow(order_date) + 2) % 7)::INT AS days_since_payday,
       day(order_date)::INT AS day_of_month,
       (day(order_date) = 30)::INT AS is_rent_due,
       (30 - day(order_date))::INT AS days_to_rent_due,
       (day(order_date) BETWEEN 27 AND 30)::INT AS is_near_rent_due
FROM named_orders
WHERE ordered_time IS NOT NULL
