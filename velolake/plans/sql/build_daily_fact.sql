SELECT trip_date, station_id, trips_started, coalesce(trips_ended, 0) AS trips_ended,
    avg_trip_duration_sec
FROM ({{velolake.operators/daily_departures}})
LEFT JOIN ({{velolake.operators/daily_arrivals}}) USING (trip_date, station_id)
