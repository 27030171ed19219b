SELECT layout, column_name, reason,
    count(*) AS cells, count(DISTINCT source_file) AS sources, min(raw_value) AS example_value
FROM ({{velolake.operators/validate_trip_rows}})
GROUP BY ALL
