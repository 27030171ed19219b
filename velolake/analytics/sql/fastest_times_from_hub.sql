WITH RECURSIVE rides AS (
    SELECT start_station_id, end_station_id, quantile_disc(duration, 0.5) AS ride_sec
    FROM ({{velolake.operators/timed_trips}})
    WHERE start_station_id <> end_station_id AND duration > 0
    GROUP BY ALL
    HAVING count(*) >= 2
), hub AS (
    SELECT start_station_id FROM stg_trips WHERE start_station_id IS NOT NULL
    GROUP BY start_station_id ORDER BY count(*) DESC, start_station_id LIMIT 1
), best(station_id, total_sec, legs) USING KEY (station_id) AS (
    SELECT start_station_id, 0::BIGINT, 0 FROM hub
    UNION ALL
    SELECT end_station_id, best.total_sec + ride_sec AS new_sec, best.legs + 1 AS new_legs
    FROM best
    JOIN rides ON start_station_id = best.station_id
    LEFT JOIN recurring.best known ON known.station_id = end_station_id
    WHERE known.station_id IS NULL OR (new_sec, new_legs) < (known.total_sec, known.legs)
    QUALIFY 1 = row_number() OVER (PARTITION BY end_station_id ORDER BY new_sec, new_legs)
)
SELECT * FROM best
