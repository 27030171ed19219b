WITH placed AS (
    SELECT *,
        (row_number() OVER (PARTITION BY trip_month ORDER BY trips DESC, station_id))::INTEGER
            AS place
    FROM ({{velolake.analytics/monthly_departures}})
)
SELECT this.trip_month, this.station_id, this.place AS station_rank, this.trips,
    earlier.place AS previous_rank, station_name
FROM placed this
LEFT JOIN placed earlier ON earlier.station_id = this.station_id
    AND earlier.trip_month = this.trip_month - INTERVAL 1 MONTH
LEFT JOIN dim_station ON dim_station.station_id = this.station_id
WHERE this.place <= 10
