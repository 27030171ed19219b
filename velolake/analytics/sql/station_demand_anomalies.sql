SELECT *,
    median(trips_started) OVER same_weekday AS usual_trips,
    if(trips_started > usual_trips, 'spike', 'drop') AS anomaly
FROM ({{velolake.analytics/daily_series}})
WINDOW same_weekday AS (
    PARTITION BY station_id, isodow(trip_date) ORDER BY trip_date
    ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER same_weekday = 8
    AND abs(trips_started - usual_trips) >= 3
    AND (trips_started >= 2 * usual_trips OR trips_started <= usual_trips / 2)
