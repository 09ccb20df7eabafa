SELECT source_no, source_seq, strftime(COLUMNS('_time$'), '%d/%m/%Y %H:%M')
FROM parsed_exports
