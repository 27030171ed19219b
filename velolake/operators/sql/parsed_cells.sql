-- One row per raw cell: its cleaned text, what it reads as, and why staging would refuse it.
WITH cells AS (
    SELECT *,
        regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare,
        CASE
            WHEN column_name LIKE '%itude' THEN 'coordinate'
            WHEN column_name LIKE '%station_id' THEN 'whole'
            WHEN column_name IN ('bikeid', 'birth_year', 'gender') THEN 'whole'
            ELSE column_name
        END AS kind
    FROM ({{velolake.operators/raw_rows}})
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (COLUMNS(* EXCLUDE (layout, source_file, row_no))))
), texts AS (
    SELECT *,
        CASE WHEN bare NOT IN ('', 'NULL', 'null', '\N', 'N/A', 'na') THEN bare END AS txt,
        CASE
            WHEN kind = 'whole' AND NOT regexp_matches(bare, '(^|\D)_|_($|\D)')
                THEN replace(bare, '_', '')
            WHEN kind = 'coordinate' THEN bare
            WHEN kind = 'tripduration' AND regexp_full_match(bare, '[+-]?\d+') THEN bare
        END AS digits
    FROM cells
), numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN coalesce(try_cast(digits AS DOUBLE), 'inf'::DOUBLE) END AS num,
        CASE WHEN regexp_full_match(digits, '[+-]?\d+(\.\d*)?')
            THEN try_cast(split_part(digits, '.', 1) AS BIGINT)
            ELSE try_cast(trunc(num) AS BIGINT) END AS whole,
        regexp_extract(txt, '^(\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3])(?::[0-5]\d){0,2})?)'
            || '(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?$', 1) AS clock
    FROM texts
)
SELECT layout, source_file, row_no, column_name, raw_value, txt, whole,
    CASE WHEN isfinite(num) THEN num END AS degrees,
    try_cast(clock || substr('....-..-.. 00:00:00', length(clock) + 1) AS TIMESTAMP) AS moment,
    CASE
        WHEN txt IS NULL THEN NULL
        WHEN kind = 'tripduration' THEN
            CASE WHEN whole IS NULL THEN 'type' WHEN whole < 0 THEN 'range' END
        WHEN kind = 'coordinate' THEN CASE
            WHEN regexp_full_match(txt, '(?i)[+-]?(nan|inf|infinity)') THEN 'range'
            WHEN num IS NULL THEN 'type'
            WHEN abs(num) > if(column_name LIKE '%latitude', 90, 180) THEN 'range' END
        WHEN kind = 'whole' THEN CASE
            WHEN regexp_full_match(txt, '(?i)[+-]?(inf|infinity)') THEN 'type'
            WHEN num IS NULL THEN NULL
            WHEN whole IS NULL THEN 'type'
            WHEN column_name = 'bikeid' THEN NULL
            WHEN try_cast(whole AS INTEGER) IS NULL THEN 'type'
            WHEN column_name = 'birth_year' THEN if(whole BETWEEN 1900 AND 2025, NULL, 'range')
            WHEN column_name = 'gender' THEN if(whole IN (0, 1, 2), NULL, 'range')
            WHEN whole < 1 THEN 'range' END
    END AS reason
FROM numbers
