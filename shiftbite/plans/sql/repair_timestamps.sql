SELECT source_no, source_seq, field, raw_text,
       CASE WHEN parsed_time IS NULL THEN 'unparsable' ELSE 'repaired' END AS outcome, parsed_time
FROM export_times
WHERE parsed_time IS NULL OR repaired_text <> raw_text
