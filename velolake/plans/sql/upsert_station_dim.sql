SELECT station_id,
    coalesce(seen.station_name, kept.station_name) AS station_name,
    coalesce(seen.lat, kept.lat) AS lat,
    coalesce(seen.lon, kept.lon) AS lon,
    CASE
        WHEN kept.station_id IS NULL THEN 'inserted'
        WHEN seen.station_id IS NULL THEN 'kept'
        ELSE 'updated'
    END AS action
FROM dim_station kept
FULL JOIN ({{velolake.operators/stations_in_trips}}) seen USING (station_id)
