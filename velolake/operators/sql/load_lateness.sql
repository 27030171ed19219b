SELECT *,
    sum(loaded_rows) OVER (PARTITION BY trip_month ORDER BY months_late)
        / sum(loaded_rows) OVER (PARTITION BY trip_month) AS share_so_far
FROM (
    SELECT date_trunc('month', starttime)::DATE AS trip_month,
        date_diff('month', starttime, loaded_at)::INT AS months_late,
        count(*) AS loaded_rows
    FROM stg_trips
    WHERE starttime IS NOT NULL
    GROUP BY ALL
)
