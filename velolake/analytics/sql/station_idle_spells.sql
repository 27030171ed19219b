WITH active AS (
    SELECT DISTINCT station_id, moment::DATE AS on_day
    FROM ({{velolake.operators/trip_ends}})
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
), calendar AS (
    SELECT station_id,
        unnest(generate_series(min(on_day), (SELECT max(on_day) FROM active), INTERVAL 1 DAY))::DATE
            AS on_day
    FROM active
    GROUP BY station_id
), idle AS (
    SELECT *, on_day - (row_number() OVER (PARTITION BY station_id ORDER BY on_day))::INTEGER AS run
    FROM calendar ANTI JOIN active USING (station_id, on_day)
)
SELECT station_id, min(on_day) AS idle_from, max(on_day) AS idle_to,
    count(*)::INTEGER AS idle_days, max(on_day) = (SELECT max(on_day) FROM active) AS ongoing
FROM idle
GROUP BY station_id, run
HAVING idle_days >= 7
