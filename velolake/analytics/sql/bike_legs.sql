-- Each bike's distinct trips in order, with where and how long before the previous one ended.
SELECT *,
    row_number() OVER ridden AS leg_no,
    lag(end_station_id) OVER ridden AS docked_at,
    date_diff('second', lag(stoptime) OVER ridden, starttime) AS pause_sec
FROM (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM stg_trips
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
)
WINDOW ridden AS (
    PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id)
