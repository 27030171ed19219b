-- The number of trips on each ordered pair of stations.
SELECT start_station_id, end_station_id, count(*) AS trips
FROM stg_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
