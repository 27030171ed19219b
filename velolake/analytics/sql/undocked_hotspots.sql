WITH RECURSIVE dense AS (
    SELECT floor(end_station_latitude * 1000)::INTEGER AS lat_cell,
        floor(end_station_longitude * 1000)::INTEGER AS lon_cell, count(*) AS trip_ends
    FROM stg_trips
    WHERE end_station_id IS NULL AND abs(end_station_latitude) + abs(end_station_longitude) > 0
    GROUP BY lat_cell, lon_cell
    QUALIFY trip_ends > avg(trip_ends) OVER ()
), reach AS (
    SELECT *, lat_cell AS y, lon_cell AS x, trip_ends AS ends FROM dense
    UNION
    SELECT reach.lat_cell, reach.lon_cell, reach.trip_ends, dense.*
    FROM reach JOIN dense
        ON dense.lat_cell BETWEEN y - 1 AND y + 1 AND dense.lon_cell BETWEEN x - 1 AND x + 1
)
SELECT lat_cell, lon_cell, trip_ends,
    min(y) AS hotspot_lat_cell, first(x ORDER BY y, x) AS hotspot_lon_cell,
    count(*) AS hotspot_cells, sum(ends)::BIGINT AS hotspot_ends
FROM reach
GROUP BY ALL
