SELECT month, platform, shift_type, is_payday, is_near_rent_due, count(*) AS orders,
       count(DISTINCT subject_id) AS subjects, coalesce(sum(total_paid), 0) AS spend,
       avg(total_paid) AS aov
FROM (SELECT * REPLACE (coalesce(shift_type, 'Unmatched') AS shift_type),
             strftime(order_date, '%Y-%m') AS month
      FROM enriched_orders)
GROUP BY CUBE (month, platform, shift_type, is_payday, is_near_rent_due)
HAVING count(*) > 0
