SELECT * EXCLUDE (layout, is_valid)
FROM ({{velolake.operators/typed_rows}})
WHERE layout = 'current'
