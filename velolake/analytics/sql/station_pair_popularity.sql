SELECT start_station_id, end_station_id,
    (row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id))::INTEGER
        AS pair_rank,
    trips, origin.station_name AS start_station_name, goal.station_name AS end_station_name
FROM ({{velolake.analytics/route_counts}})
LEFT JOIN dim_station origin ON origin.station_id = start_station_id
LEFT JOIN dim_station goal ON goal.station_id = end_station_id
QUALIFY pair_rank <= 20
