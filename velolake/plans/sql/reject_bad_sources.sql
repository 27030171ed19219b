SELECT * EXCLUDE (is_valid)
FROM ({{velolake.operators/typed_rows}})
QUALIFY bool_and(is_valid) OVER (PARTITION BY layout, source_file)
