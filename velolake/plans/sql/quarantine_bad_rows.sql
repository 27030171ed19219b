SELECT layout, source_file,
    count(DISTINCT row_no) - count(DISTINCT row_no) FILTER (reason IS NOT NULL) AS rows_staged,
    count(DISTINCT row_no) FILTER (reason IS NOT NULL) AS rows_quarantined,
    min(row_no) FILTER (reason IS NOT NULL) AS first_bad_row,
    coalesce(
        string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (reason IS NOT NULL), ''
    ) AS failed_columns
FROM ({{velolake.operators/parsed_cells}})
GROUP BY ALL
