SELECT source_no, source_seq, p.ordered_time, p.delivered_time,
       delivery_before_order, year_diff, year_mismatch, delivery_time_bad
FROM parsed_exports p
JOIN clean_orders USING (source_no, source_seq)
