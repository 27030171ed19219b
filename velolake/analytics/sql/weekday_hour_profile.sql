WITH departures AS (
    SELECT start_station_id AS station_id, hour(starttime)::INTEGER AS start_hour, starttime
    FROM stg_trips
    WHERE station_id IS NOT NULL AND starttime IS NOT NULL
), grid AS (
    SELECT station_id, count(*) AS total, unnest(range(24))::INTEGER AS start_hour
    FROM departures
    GROUP BY station_id
)
SELECT station_id, start_hour,
    count(*) FILTER (isodow(starttime) = 1) AS mon,
    count(*) FILTER (isodow(starttime) = 2) AS tue,
    count(*) FILTER (isodow(starttime) = 3) AS wed,
    count(*) FILTER (isodow(starttime) = 4) AS thu,
    count(*) FILTER (isodow(starttime) = 5) AS fri,
    count(*) FILTER (isodow(starttime) = 6) AS sat,
    count(*) FILTER (isodow(starttime) = 7) AS sun,
    count(starttime) / total AS hour_share
FROM grid LEFT JOIN departures USING (station_id, start_hour)
GROUP BY station_id, start_hour, total
