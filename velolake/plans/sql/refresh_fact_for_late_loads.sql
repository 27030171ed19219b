WITH all_trips AS (
    SELECT * FROM stg_trips
), earlier AS (
    WITH stg_trips AS (SELECT * FROM all_trips WHERE loaded_at < '2025-04-01')
    {{velolake.plans/build_daily_fact}}
), changed AS (
    SELECT * FROM ({{velolake.plans/build_daily_fact}}) EXCEPT SELECT * FROM earlier
)
SELECT changed.*,
    if(earlier.trips_started IS NULL, 'inserted', 'updated') AS action,
    earlier.trips_started AS previous_trips_started
FROM changed LEFT JOIN earlier USING (trip_date, station_id)
