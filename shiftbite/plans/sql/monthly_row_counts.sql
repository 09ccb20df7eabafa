SELECT month, month_rows
FROM fact_audit
