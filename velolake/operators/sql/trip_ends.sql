-- One row for the start and one for the end of every staged trip.
SELECT true AS is_start, starttime AS moment, start_station_id AS station_id,
    start_station_name AS station_name, start_station_latitude AS lat,
    start_station_longitude AS lon, starttime, loaded_at
FROM stg_trips
UNION ALL
SELECT false, stoptime, end_station_id, end_station_name, end_station_latitude,
    end_station_longitude, starttime, loaded_at
FROM stg_trips
