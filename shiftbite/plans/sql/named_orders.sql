-- The clean orders with standard names, fee measures and their time of arrival.
SELECT c.* REPLACE (
           CASE WHEN lower(c.platform) = 'forkwing' THEN 'Forkwing'
                WHEN lower(c.platform) IN ('peckish otter', 'peckishotter') THEN 'PeckishOtter'
                ELSE coalesce(lower(c.platform), 'Unknown') END AS platform),
       coalesce(c.restaurant_name, 'Unknown') AS restaurant,
       coalesce(c.delivery_fee, 0) + coalesce(c.service_fee, 0) AS total_fees,
       CASE WHEN c.total_paid > 0 THEN total_fees / c.total_paid END AS fees_ratio,
       coalesce(isodow(c.order_date) >= 6, false)::INT AS is_weekend,
       coalesce(c.order_hour >= 22 OR c.order_hour <= 5, false)::INT AS is_late_night,
       v.exported_at
FROM clean_orders c
JOIN export_values v USING (source_no, source_seq)
