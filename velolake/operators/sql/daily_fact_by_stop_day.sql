WITH leaving AS (
    SELECT starttime::DATE AS trip_date, start_station_id AS station_id, count(*) AS outward,
        ((2 * sum(duration) + count(duration)) // (2 * count(duration)))::BIGINT AS mean_sec
    FROM ({{velolake.operators/timed_trips}})
    GROUP BY ALL
), arriving AS (
    SELECT stoptime::DATE AS trip_date, end_station_id AS station_id, count(*) AS inward
    FROM stg_trips
    GROUP BY ALL
)
SELECT trip_date, station_id,
    coalesce(outward, 0) AS trips_started, coalesce(inward, 0) AS trips_ended,
    mean_sec AS avg_trip_duration_sec, trips_ended - trips_started AS net_arrivals
FROM leaving FULL JOIN arriving USING (trip_date, station_id)
WHERE trip_date IS NOT NULL AND station_id IS NOT NULL
