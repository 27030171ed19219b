SELECT date_trunc('month', starttime)::DATE AS trip_month, usertype, rideable_type,
    count(*) AS trips, sum(km) AS total_km,
    sum(km) FILTER (duration > 0) / (sum(duration) FILTER (duration > 0) / 3600) AS speed_kmh
FROM (
    SELECT *,
        2 * 6371 * asin(least(1, sqrt(sin(radians(lat2 - lat1) / 2) ** 2
            + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2))) AS km
    FROM ({{velolake.analytics/located_trips}})
    WHERE starttime IS NOT NULL
)
GROUP BY ALL
