SELECT coalesce(strftime(starttime, '%Y-%m'), 'unknown') AS export_month,
    * EXCLUDE (source_file, loaded_at) REPLACE (
        nullif(start_station_name, '') AS start_station_name,
        nullif(end_station_name, '') AS end_station_name,
        nullif(usertype, '') AS usertype,
        nullif(ride_id, '') AS ride_id,
        nullif(rideable_type, '') AS rideable_type)
FROM stg_trips
