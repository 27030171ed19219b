SELECT date_trunc('month', starttime)::DATE AS trip_month,
    docked_at AS from_station_id, start_station_id AS to_station_id,
    count(*) AS moves, count(DISTINCT bikeid) AS bikes,
    avg(pause_sec) FILTER (pause_sec >= 0) AS avg_gap_sec
FROM ({{velolake.analytics/bike_legs}})
WHERE docked_at <> start_station_id
GROUP BY ALL
