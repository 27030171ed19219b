WITH rides AS (SELECT DISTINCT bikeid, starttime, stoptime FROM stg_trips WHERE stoptime > starttime)
SELECT bikeid, one.starttime AS first_start, one.stoptime AS first_stop,
    other.starttime AS second_start, other.stoptime AS second_stop,
    date_diff('second', other.starttime, least(one.stoptime, other.stoptime)) AS overlap_sec
FROM rides one JOIN rides other USING (bikeid)
WHERE other.starttime < one.stoptime
    AND (one.starttime, one.stoptime) < (other.starttime, other.stoptime)
