WITH spots AS (
    SELECT lat, lon, count(*) AS trip_ends
    FROM ({{velolake.operators/trip_ends}})
    WHERE station_id IS NULL AND abs(lat) + abs(lon) > 0
    GROUP BY ALL
)
SELECT spots.*, station_id, distance_m
FROM spots LEFT JOIN LATERAL (
    SELECT station_id,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(dock.lat - spots.lat) / 2) ** 2
            + cos(radians(spots.lat)) * cos(radians(dock.lat))
                * sin(radians(dock.lon - spots.lon) / 2) ** 2))) AS distance_m
    FROM dim_station dock
    WHERE abs(dock.lat) + abs(dock.lon) > 0 AND distance_m <= 500
    ORDER BY distance_m, station_id
    LIMIT 1
) ON true
