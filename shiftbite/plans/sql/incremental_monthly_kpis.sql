SELECT k.*, count(DISTINCT date_trunc('quarter', exported_at)) AS loads,
       max(date_trunc('quarter', exported_at))::DATE AS last_load_start
FROM kpi_monthly k
JOIN named_orders o
  ON o.subject_id = k.subject_id AND strftime(ordered_time, '%Y-%m') IS NOT DISTINCT FROM k.month
GROUP BY ALL
