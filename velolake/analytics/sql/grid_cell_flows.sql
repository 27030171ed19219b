WITH flows AS (
    SELECT floor(lat1 * 100)::INTEGER AS from_lat_cell, floor(lon1 * 100)::INTEGER AS from_lon_cell,
        floor(lat2 * 100)::INTEGER AS to_lat_cell, floor(lon2 * 100)::INTEGER AS to_lon_cell,
        count(*) AS trips
    FROM ({{velolake.analytics/located_trips}})
    GROUP BY ALL
)
SELECT there.*, coalesce(back.trips, 0) AS reverse_trips,
    there.trips / sum(there.trips) OVER (PARTITION BY there.from_lat_cell, there.from_lon_cell)
        AS origin_share
FROM flows there LEFT JOIN flows back
    ON back.from_lat_cell = there.to_lat_cell AND back.from_lon_cell = there.to_lon_cell
    AND back.to_lat_cell = there.from_lat_cell AND back.to_lon_cell = there.from_lon_cell
