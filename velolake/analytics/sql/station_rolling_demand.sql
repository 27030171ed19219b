SELECT *,
    CASE WHEN count(*) OVER one_week = 7 THEN avg(trips_started) OVER one_week END AS mean_7d,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(trips_started) OVER four_weeks END AS mean_28d,
    (sum(trips_started) OVER so_far)::BIGINT AS running_total
FROM ({{velolake.analytics/daily_series}})
WINDOW so_far AS (PARTITION BY station_id ORDER BY trip_date),
    one_week AS (PARTITION BY station_id ORDER BY trip_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY station_id ORDER BY trip_date ROWS 27 PRECEDING)
