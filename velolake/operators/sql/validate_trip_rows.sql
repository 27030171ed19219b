SELECT layout, source_file, row_no, column_name, raw_value, reason
FROM ({{velolake.operators/parsed_cells}})
WHERE reason IS NOT NULL
