SELECT * EXCLUDE (source_file, loaded_at, duration) REPLACE (duration AS tripduration),
    tripduration IS NULL AND duration IS NOT NULL AS derived
FROM ({{velolake.operators/timed_trips}})
