SELECT usertype, gender, age_band, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY usertype) AS usertype_share,
    median(tripduration) AS median_duration_sec
FROM (
    SELECT *,
        year(starttime) - birth_year AS age,
        CASE WHEN age >= 0 THEN (age // 10 * 10)::INTEGER END AS age_band
    FROM stg_trips
    WHERE starttime IS NOT NULL AND (birth_year IS NOT NULL OR gender IS NOT NULL)
)
GROUP BY usertype, gender, age_band
