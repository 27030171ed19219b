WITH first_fact AS ({{velolake.plans/build_daily_fact}}),
first_stations AS ({{velolake.plans/upsert_station_dim}}),
remaining AS (FROM stg_trips WHERE loaded_at::DATE <> DATE '2025-02-06'),
fact AS (WITH stg_trips AS (FROM remaining) {{velolake.plans/build_daily_fact}}),
stations AS (
    WITH stg_trips AS (FROM remaining), dim_station AS (FROM first_stations)
    {{velolake.plans/upsert_station_dim}}
)
SELECT trip_date, station_id, fact.trips_started, fact.trips_ended, fact.avg_trip_duration_sec,
    station_name, lat, lon,
    CASE
        WHEN fact.trips_started IS NULL THEN 'deleted'
        WHEN fact IS DISTINCT FROM first_fact THEN 'updated'
        ELSE 'kept'
    END AS action
FROM first_fact LEFT JOIN fact USING (trip_date, station_id) JOIN stations USING (station_id)
