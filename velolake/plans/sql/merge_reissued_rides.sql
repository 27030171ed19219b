WITH winners AS (
    SELECT * EXCLUDE (layout, source_file, row_no, is_valid)
    FROM ({{velolake.operators/typed_rows}})
    WHERE layout = 'current' AND is_valid AND ride_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ride_id ORDER BY source_file DESC, row_no DESC)
)
SELECT * EXCLUDE (source_file, loaded_at), 'kept' AS action
FROM stg_trips ANTI JOIN winners USING (ride_id)
UNION ALL
SELECT *, if(ride_id IN (SELECT ride_id FROM stg_trips), 'replaced', 'inserted') FROM winners
