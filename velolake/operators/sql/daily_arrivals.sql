SELECT starttime::DATE AS trip_date, end_station_id AS station_id, count(*) AS trips_ended
FROM stg_trips
WHERE trip_date IS NOT NULL AND station_id IS NOT NULL
GROUP BY ALL
