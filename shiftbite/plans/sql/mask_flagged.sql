SELECT source_no, source_seq, ordered_time,
       CASE WHEN NOT delivery_time_bad THEN delivered_time END AS delivered_time, delivery_time_bad
FROM cross_field_flags
