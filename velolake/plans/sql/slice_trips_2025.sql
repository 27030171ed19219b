SELECT * EXCLUDE (source_file, loaded_at) FROM stg_trips WHERE year(starttime) = 2025
