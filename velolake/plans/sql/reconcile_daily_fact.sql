WITH staged AS (
    SELECT CAST(date_trunc('month', starttime) AS DATE) AS trip_month,
           count(*) AS staged_rows,
           count(start_station_id) FILTER (starttime IS NOT NULL) AS staged_departures,
           count(end_station_id) FILTER (starttime IS NOT NULL) AS staged_arrivals
    FROM stg_trips
    GROUP BY ALL
), published AS (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS trip_month,
           CAST(sum(trips_started) AS BIGINT) AS departures,
           CAST(sum(trips_ended) AS BIGINT) AS arrivals
    FROM ({{velolake.plans/build_daily_fact}})
    GROUP BY ALL
)
SELECT trip_month,
       staged_rows,
       coalesce(departures, 0) AS fact_departures,
       coalesce(arrivals, 0) AS fact_arrivals,
       staged_rows - staged_departures AS rows_without_key,
       staged_arrivals - coalesce(arrivals, 0) AS arrivals_left_out,
       staged_departures - coalesce(departures, 0) AS unexplained_rows
FROM staged LEFT JOIN published USING (trip_month)
