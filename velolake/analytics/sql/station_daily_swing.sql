WITH events AS (
    SELECT station_id, moment, moment::DATE AS trip_date, if(is_start, -1, 1) AS step,
        sum(step) OVER (PARTITION BY station_id, trip_date ORDER BY moment) AS balance
    FROM ({{velolake.operators/trip_ends}})
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT station_id, trip_date,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(balance), 0)::BIGINT AS docks_needed,
    sum(step)::BIGINT AS closing_balance,
    CASE WHEN min(balance) < 0 THEN first(moment ORDER BY balance, moment) END AS lowest_at
FROM events
GROUP BY station_id, trip_date
