SELECT month(starttime)::INTEGER AS month_no, count(*) AS trips
FROM stg_trips
WHERE year(starttime) = 2025
GROUP BY ALL
