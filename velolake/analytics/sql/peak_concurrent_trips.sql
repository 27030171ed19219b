WITH rides AS (
    SELECT starttime, stoptime FROM stg_trips WHERE stoptime > starttime
), events AS (
    SELECT starttime AS moment, 1 AS step FROM rides
    UNION ALL SELECT stoptime, -1 FROM rides
    UNION ALL SELECT unnest(generate_series(starttime::DATE, stoptime, INTERVAL 1 DAY)), 0 FROM rides
), levels AS (
    SELECT moment, sum(step) OVER (ORDER BY moment) AS under_way FROM events
)
SELECT moment::DATE AS trip_date, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY trip_date
