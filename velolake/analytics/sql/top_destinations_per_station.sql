SELECT start_station_id, end_station_id,
    (row_number() OVER (origin ORDER BY count(*) DESC, end_station_id))::INTEGER
        AS destination_rank,
    count(*) AS trips, count(*) / sum(count(*)) OVER origin AS trip_share,
    median(duration) AS median_duration_sec
FROM ({{velolake.operators/timed_trips}})
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
WINDOW origin AS (PARTITION BY start_station_id)
QUALIFY destination_rank <= 3
