WITH grouped AS (
    SELECT *,
        count(*) FILTER ((docked_at = start_station_id AND pause_sec BETWEEN 0 AND 300) IS NOT TRUE)
            OVER (PARTITION BY bikeid ORDER BY leg_no) AS journey
    FROM ({{velolake.analytics/bike_legs}})
)
SELECT bikeid, (row_number() OVER (PARTITION BY bikeid ORDER BY journey))::INTEGER AS chain_no,
    count(*)::INTEGER AS legs,
    first(starttime ORDER BY leg_no) AS chain_start,
    last(stoptime ORDER BY leg_no) AS chain_stop,
    first(start_station_id ORDER BY leg_no) AS start_station_id,
    last(end_station_id ORDER BY leg_no) AS end_station_id
FROM grouped
GROUP BY bikeid, journey
HAVING count(*) >= 2
