-- The number of departures per station and month.
SELECT start_station_id AS station_id, date_trunc('month', starttime)::DATE AS trip_month,
    count(*) AS trips
FROM stg_trips
WHERE station_id IS NOT NULL AND trip_month IS NOT NULL
GROUP BY ALL
