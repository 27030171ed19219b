SELECT ride_id, bikeid, starttime, start_station_id, end_station_id, duration AS duration_sec,
    count(*) OVER route AS route_trips, median(duration) OVER route AS route_median_sec
FROM ({{velolake.operators/timed_trips}})
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration IS NOT NULL
WINDOW route AS (PARTITION BY start_station_id, end_station_id)
QUALIFY route_trips >= 3 AND duration > 3 * route_median_sec
