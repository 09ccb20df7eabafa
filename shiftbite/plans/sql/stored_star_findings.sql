SELECT subject_id, orders_cnt, total_spend, median_delivery, late_night_share, top_restaurant,
       (SELECT count(*) FROM order_kpis t WHERE t.subject_id = k.subject_id) AS order_days,
       (SELECT value FROM behavior_metrics t
        WHERE t.subject_id = k.subject_id AND metric = 'avg_repurchase_gap_days'
       ) AS avg_repurchase_gap_days,
       (SELECT count(*) FROM roster_enrichment t
        WHERE t.subject_id = k.subject_id AND is_workday = 1) AS workday_orders,
       (SELECT count(*) FROM finance_context t
        WHERE t.subject_id = k.subject_id AND is_near_rent_due = 1) AS near_rent_orders,
       (SELECT median_amount FROM cashflow_kpis t
        WHERE t.subject_id = k.subject_id AND cycle = 'is_payday' AND bucket = 1
          AND measure = 'total_paid') AS payday_median,
       (SELECT count(rice_ratio) FROM food_context t
        WHERE t.subject_id = k.subject_id) AS profiled_orders,
       (SELECT count(*) FROM template_shift_timing t
        WHERE t.subject_id = k.subject_id AND is_after_shift_fixed = 1) AS after_shift_orders
FROM kpi_overall k
