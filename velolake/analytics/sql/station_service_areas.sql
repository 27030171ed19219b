WITH RECURSIVE linked(one, other) AS (
    SELECT start_station_id, end_station_id FROM stg_trips WHERE start_station_id <> end_station_id
    INTERSECT
    SELECT end_station_id, start_station_id FROM stg_trips
), areas(station_id, area_id) USING KEY (station_id) AS (
    SELECT DISTINCT station_id, station_id
    FROM ({{velolake.operators/trip_ends}})
    WHERE station_id IS NOT NULL
    UNION ALL
    SELECT other, min(areas.area_id)
    FROM areas
    JOIN linked ON one = areas.station_id
    JOIN recurring.areas known ON known.station_id = other AND known.area_id > areas.area_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY area_id) AS area_stations,
    (SELECT count(*) FROM linked WHERE one = station_id) AS links
FROM areas
