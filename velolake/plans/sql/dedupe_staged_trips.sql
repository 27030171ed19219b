WITH keyed AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (source_file, loaded_at))) AS trip FROM stg_trips
)
SELECT * EXCLUDE (trip), count(*) OVER same_trip AS copies
FROM keyed
WINDOW same_trip AS (PARTITION BY ride_id, CASE WHEN ride_id IS NULL THEN trip END)
QUALIFY 1 = row_number() OVER (
    same_trip ORDER BY loaded_at DESC, stoptime DESC NULLS LAST, source_file, trip)
