-- Staging with each trip's reported or derived duration.
SELECT *,
    coalesce(
        tripduration,
        CASE WHEN stoptime > starttime THEN date_diff('second', starttime, stoptime) END
    ) AS duration
FROM stg_trips
