SELECT starttime::DATE AS trip_date, start_station_id AS station_id, count(*) AS trips_started,
    ((2 * sum(tripduration) + count(tripduration)) // (2 * count(tripduration)))::BIGINT
        AS avg_trip_duration_sec
FROM stg_trips
WHERE trip_date IS NOT NULL AND station_id IS NOT NULL
GROUP BY ALL
