WITH monthly AS (
    SELECT station_id, date_trunc('month', starttime)::DATE AS first_day, station_name,
        count(*) AS seen
    FROM ({{velolake.operators/trip_ends}})
    WHERE starttime IS NOT NULL AND station_id IS NOT NULL AND station_name IS NOT NULL
    GROUP BY station_id, first_day, station_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, first_day ORDER BY seen DESC, station_name DESC)
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY station_id ORDER BY first_day)
            - row_number() OVER (PARTITION BY station_id, station_name ORDER BY first_day) AS run
    FROM monthly
), versions AS (
    SELECT station_id, station_name, min(first_day) AS valid_from, sum(seen)::BIGINT AS sightings
    FROM runs
    GROUP BY station_id, station_name, run
)
SELECT station_id, (row_number() OVER history)::INTEGER AS version_no, station_name, valid_from,
    lead(valid_from) OVER history AS valid_to, sightings
FROM versions
WINDOW history AS (PARTITION BY station_id ORDER BY valid_from)
