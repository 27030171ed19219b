-- The rows of both layouts, cleaned and typed, and whether staging would take them.
SELECT * REPLACE (
    CASE
        WHEN usertype IN ('member', 'subscriber', 'annual member') THEN 'Subscriber'
        WHEN usertype IN ('casual', 'customer', 'one day', 'day pass') THEN 'Customer'
        ELSE array_to_string(
            [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(usertype, '\pL+|\PL+')], '')
    END AS usertype)
FROM (
    SELECT layout, source_file, row_no,
        max(whole) FILTER (column_name = 'tripduration') AS tripduration,
        max(moment) FILTER (column_name = 'starttime') AS starttime,
        max(moment) FILTER (column_name = 'stoptime') AS stoptime,
        max(whole) FILTER (column_name = 'start_station_id') AS start_station_id,
        max(txt) FILTER (column_name = 'start_station_name') AS start_station_name,
        max(degrees) FILTER (column_name = 'start_station_latitude') AS start_station_latitude,
        max(degrees) FILTER (column_name = 'start_station_longitude') AS start_station_longitude,
        max(whole) FILTER (column_name = 'end_station_id') AS end_station_id,
        max(txt) FILTER (column_name = 'end_station_name') AS end_station_name,
        max(degrees) FILTER (column_name = 'end_station_latitude') AS end_station_latitude,
        max(degrees) FILTER (column_name = 'end_station_longitude') AS end_station_longitude,
        max(whole) FILTER (column_name = 'bikeid') AS bikeid,
        max(lower(txt)) FILTER (column_name = 'usertype') AS usertype,
        max(try_cast(whole AS INTEGER)) FILTER (column_name = 'birth_year') AS birth_year,
        max(try_cast(whole AS INTEGER)) FILTER (column_name = 'gender') AS gender,
        max(txt) FILTER (column_name = 'ride_id') AS ride_id,
        max(txt) FILTER (column_name = 'rideable_type') AS rideable_type,
        count(reason) = 0 AS is_valid
    FROM ({{velolake.operators/parsed_cells}})
    GROUP BY layout, source_file, row_no
)
