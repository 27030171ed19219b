SELECT grouping(trip_month, start_hour, usertype, rideable_type)::INTEGER AS rolled_up,
    trip_month, start_hour, usertype, rideable_type,
    count(*) AS trips, count(DISTINCT start_station_id) AS start_stations,
    ((2 * sum(duration) + count(duration)) // (2 * count(duration)))::BIGINT
        AS avg_trip_duration_sec
FROM (
    SELECT *,
        date_trunc('month', starttime)::DATE AS trip_month, hour(starttime)::INTEGER AS start_hour
    FROM ({{velolake.operators/timed_trips}})
    WHERE starttime IS NOT NULL
)
GROUP BY CUBE (trip_month, start_hour, usertype, rideable_type)
HAVING trips > 0
