-- Each station's departures on every day from its first departure to its last.
WITH counted AS ({{velolake.operators/daily_departures}}), calendar AS (
    SELECT station_id,
        unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM counted
    GROUP BY station_id
)
SELECT station_id, trip_date, coalesce(trips_started, 0) AS trips_started
FROM calendar LEFT JOIN counted USING (station_id, trip_date)
