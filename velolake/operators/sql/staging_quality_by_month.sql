SELECT date_trunc('month', starttime)::DATE AS trip_month,
    count(*) AS total_rows,
    count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (source_file, loaded_at)))) AS repeated_rows,
    count(*) FILTER (date_diff('month', starttime, loaded_at) >= 2) AS late_rows,
    count(*) - count(start_station_id) AS no_start_station,
    count(*) - count(end_station_id) AS no_end_station,
    count(*) - count(tripduration) AS no_duration,
    count(*) FILTER (stoptime <= starttime) AS stop_not_after_start,
    count(*) FILTER (abs(tripduration::HUGEINT - date_diff('second', starttime, stoptime)) > 60)
        AS duration_mismatch
FROM stg_trips
GROUP BY trip_month
