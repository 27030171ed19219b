SELECT usertype, count(*) AS trips, count(*) / (SELECT count(*) FROM stg_trips) AS trip_share
FROM stg_trips
GROUP BY usertype
