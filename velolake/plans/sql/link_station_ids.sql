WITH ends AS (
    SELECT source_file, row_no, split_part(column_name, '_', 1) AS side,
        max(txt) FILTER (column_name LIKE '%station_id') AS station_code,
        max(whole) FILTER (column_name LIKE '%station_id') AS loaded_id,
        max(txt) FILTER (column_name LIKE '%name') AS name,
        max(degrees) FILTER (column_name LIKE '%latitude') AS y,
        max(degrees) FILTER (column_name LIKE '%longitude') AS x
    FROM ({{velolake.operators/parsed_cells}})
    WHERE layout = 'current' AND column_name LIKE '%station%'
    GROUP BY ALL
), ballots AS (
    SELECT station_code, loaded_id, (
        SELECT station_id
        FROM (
            SELECT *, 2 * 6371000 * asin(least(1, sqrt(abs(sin(radians(lat - y) / 2) ** 2
                + cos(radians(y)) * cos(radians(lat)) * sin(radians(lon - x) / 2) ** 2)))) AS metres
            FROM dim_station
            WHERE nullif(regexp_replace(lower(station_name), '[\t-\r\x{85}\p{Z}]', '', 'g'), '')
                    = regexp_replace(lower(name), '[\t-\r\x{85}\p{Z}]', '', 'g')
                AND abs(lat) <= 90 AND abs(lon) <= 180 AND abs(lat) + abs(lon) > 0
                AND abs(y) <= 90 AND abs(x) <= 180 AND abs(y) + abs(x) > 0)
        WHERE metres <= 200
        ORDER BY metres, station_id
        LIMIT 1) AS choice
    FROM ends
    WHERE station_code IS NOT NULL
), tallies AS (
    SELECT *, count(choice) OVER (PARTITION BY station_code, choice) AS in_favour,
        count(choice) OVER (PARTITION BY station_code) AS votes
    FROM ballots
)
SELECT station_code, count(*) AS trip_ends, loaded_id, votes,
    max(choice) FILTER (2 * in_favour > votes) AS station_id
FROM tallies
GROUP BY ALL
