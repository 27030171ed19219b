SELECT station_id, max(station_name) AS station_name, max(lat) AS lat, max(lon) AS lon
FROM ({{velolake.operators/trip_ends}})
WHERE station_id IS NOT NULL
GROUP BY ALL
