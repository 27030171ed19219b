SELECT hour(starttime)::INTEGER AS start_hour, count(*) AS trips, count(duration) AS timed_trips,
    ((2 * sum(duration) + count(duration)) // (2 * count(duration)))::BIGINT
        AS avg_trip_duration_sec
FROM ({{velolake.operators/timed_trips}})
WHERE starttime IS NOT NULL
GROUP BY ALL
