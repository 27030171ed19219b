WITH usual AS (
    SELECT station_id, lat AS usual_lat, lon AS usual_lon, count(*) AS usual_sightings
    FROM ({{velolake.operators/trip_ends}})
    WHERE abs(lat) + abs(lon) > 0
    GROUP BY station_id, lat, lon
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY count(*) DESC, lat DESC, lon DESC) = 1
)
SELECT station_id, lat, lon, usual_lat, usual_lon, usual_sightings,
    2 * 6371000 * asin(least(1, sqrt(sin(radians(usual_lat - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(usual_lat))
            * sin(radians(usual_lon - lon) / 2) ** 2))) AS distance_m
FROM ({{velolake.operators/stations_in_trips}}) JOIN usual USING (station_id)
WHERE distance_m > 200
