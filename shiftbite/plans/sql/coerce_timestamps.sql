SELECT source_no, source_seq,
       max(parsed_time) FILTER (field = 'ordered_time' AND repaired_text = raw_text) AS ordered_time,
       max(parsed_time) FILTER (field = 'delivered_time' AND repaired_text = raw_text) AS delivered_time
FROM export_values
LEFT JOIN export_times USING (source_no, source_seq)
GROUP BY source_no, source_seq
