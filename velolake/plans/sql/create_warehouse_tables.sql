WITH filled AS (
    SELECT 'staging' AS table_name, * FROM (
        UNPIVOT (
            SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (source_file, loaded_at)))
            FROM stg_trips
        ) ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_count)
    UNION ALL
    SELECT 'dimension', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_station)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_count)
), declared(table_name, column_names) AS (
    VALUES
    ('staging', [
        'tripduration', 'starttime', 'stoptime', 'start_station_id', 'start_station_name',
        'start_station_latitude', 'start_station_longitude', 'end_station_id', 'end_station_name',
        'end_station_latitude', 'end_station_longitude', 'bikeid', 'usertype', 'birth_year',
        'gender', 'ride_id', 'rideable_type']),
    ('dimension', ['station_id', 'station_name', 'lat', 'lon']),
    ('fact', ['trip_date', 'station_id', 'trips_started', 'trips_ended', 'avg_trip_duration_sec'])
)
SELECT table_name, column_name, list_position(column_names, column_name) AS column_no,
    coalesce(row_count, 0) AS row_count, coalesce(filled_count, 0) AS filled_count
FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
LEFT JOIN filled USING (table_name, column_name)
