SELECT u.platform AS raw_text, o.platform, count(*) AS orders
FROM union_sources u
JOIN named_orders o USING (source_no, source_seq)
GROUP BY ALL
