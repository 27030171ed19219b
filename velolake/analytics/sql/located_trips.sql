-- The trips with a usable position at both ends.
SELECT *,
    start_station_latitude AS lat1, start_station_longitude AS lon1,
    end_station_latitude AS lat2, end_station_longitude AS lon2
FROM ({{velolake.operators/timed_trips}})
WHERE abs(lat1) + abs(lon1) > 0 AND abs(lat2) + abs(lon2) > 0
