-- The raw rows of both layouts under the trip columns' names.
SELECT 'legacy' AS layout, *, NULL::VARCHAR AS ride_id, NULL::VARCHAR AS rideable_type
FROM legacy_trip_rows
UNION ALL BY NAME
SELECT 'current' AS layout, * RENAME (
    started_at AS starttime, ended_at AS stoptime, member_casual AS usertype,
    start_lat AS start_station_latitude, start_lng AS start_station_longitude,
    end_lat AS end_station_latitude, end_lng AS end_station_longitude)
FROM current_trip_rows
