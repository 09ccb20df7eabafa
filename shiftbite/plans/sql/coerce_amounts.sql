WITH cells AS (
    SELECT source_no,
           unnest(['food_cost', 'delivery_fee', 'service_fee', 'total_paid']) AS field,
           unnest([v.food_cost, v.delivery_fee, v.service_fee, v.total_paid]) AS cell,
           unnest([n.food_cost, n.delivery_fee, n.service_fee, n.total_paid]) AS amount
    FROM export_values v
    JOIN export_numbers n USING (source_no, source_seq)
)
SELECT source_no, field, count(*) - count(cell) AS missing_cells, count(amount) AS valid_cells,
       count(cell) - count(amount) AS unparsable_cells, coalesce(sum(amount), 0) AS total_amount
FROM cells
GROUP BY ALL
