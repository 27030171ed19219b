WITH lenient AS (
    SELECT *,
        txt IS NOT NULL AND reason IS NULL
            AND if(column_name LIKE '%time', moment IS NULL, whole IS NULL) AS is_lost
    FROM ({{velolake.operators/parsed_cells}})
    WHERE column_name IN (
        'starttime', 'stoptime', 'start_station_id', 'end_station_id',
        'bikeid', 'birth_year', 'gender')
)
SELECT layout, source_file, column_name,
    count(*) AS total_rows,
    count(*) FILTER (txt IS NULL) AS missing_cells,
    count(*) FILTER (is_lost) AS lost_cells,
    min(txt) FILTER (is_lost) AS example_value
FROM lenient
GROUP BY ALL
HAVING lost_cells > 0
