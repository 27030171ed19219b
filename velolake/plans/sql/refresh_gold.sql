SELECT dim.station_id, station_name, lat, lon,
    count(trip_date) AS fact_days,
    coalesce(sum(trips_started), 0)::BIGINT AS trips_started,
    coalesce(sum(trips_ended), 0)::BIGINT AS trips_ended,
    (SELECT count(*) FROM stg_trips WHERE start_station_id = dim.station_id
        AND year(starttime) = 2025) AS trips_2025
FROM ({{velolake.plans/upsert_station_dim}}) dim
LEFT JOIN ({{velolake.plans/build_daily_fact}}) USING (station_id)
GROUP BY dim.station_id, station_name, lat, lon
