WITH cells AS (
    SELECT * FROM ({{velolake.operators/parsed_cells}}) WHERE layout = 'current'
), sightings AS (
    SELECT ids.whole AS station_id, try_cast(replace(ids.txt, '_', '') AS DOUBLE) AS raw_id,
        labels.txt AS station_name, count(*) AS ends
    FROM cells ids JOIN cells labels USING (source_file, row_no)
    WHERE ids.column_name LIKE '%station_id'
        AND labels.column_name = replace(ids.column_name, '_id', '_name')
        AND ids.whole BETWEEN 1 AND 2147483647
    GROUP BY ALL
)
SELECT station_id, raw_id, count(*) OVER (PARTITION BY station_id) AS merged_ids,
    sum(ends)::BIGINT AS trip_ends,
    any_value(station_name ORDER BY ends DESC, station_name DESC) AS station_name
FROM sightings
GROUP BY station_id, raw_id
QUALIFY merged_ids > 1
