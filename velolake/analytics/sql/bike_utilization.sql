WITH rides AS (
    SELECT bikeid, starttime, stoptime FROM stg_trips
    WHERE bikeid IS NOT NULL AND stoptime > starttime
), events AS (
    SELECT bikeid, starttime AS moment, 1 AS step FROM rides
    UNION ALL SELECT bikeid, stoptime, -1 FROM rides
    UNION ALL
    SELECT bikeid,
        unnest(generate_series(date_trunc('month', starttime), stoptime, INTERVAL 1 MONTH)), 0
    FROM rides
), stretches AS (
    SELECT bikeid, moment, sum(step) OVER in_order AS under_way,
        date_diff('second', moment, lead(moment) OVER in_order) AS length_sec
    FROM events
    WINDOW in_order AS (PARTITION BY bikeid ORDER BY moment)
)
SELECT bikeid, date_trunc('month', moment)::DATE AS trip_month, sum(length_sec)::BIGINT AS busy_sec,
    busy_sec / (86400 * day(last_day(any_value(moment)))) AS utilization
FROM stretches
WHERE under_way > 0 AND length_sec > 0
GROUP BY bikeid, trip_month
