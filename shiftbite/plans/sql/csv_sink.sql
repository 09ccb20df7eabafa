SELECT *
FROM order_kpis
