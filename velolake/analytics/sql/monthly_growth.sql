WITH monthly AS ({{velolake.analytics/monthly_departures}}), compared AS (
    SELECT this.*,
        coalesce(max(other.trips)
            FILTER (other.trip_month = this.trip_month - INTERVAL 1 MONTH), 0)
            AS previous_month_trips,
        coalesce(max(other.trips)
            FILTER (other.trip_month = this.trip_month - INTERVAL 1 YEAR), 0)
            AS previous_year_trips,
        sum(other.trips) FILTER (year(other.trip_month) = year(this.trip_month)) AS this_year
    FROM monthly this JOIN monthly other
        ON other.station_id = this.station_id AND other.trip_month <= this.trip_month
    GROUP BY ALL
)
SELECT * EXCLUDE (this_year),
    (trips - previous_month_trips) / nullif(previous_month_trips, 0) AS month_growth,
    (trips - previous_year_trips) / nullif(previous_year_trips, 0) AS year_growth,
    this_year::BIGINT AS year_to_date_trips
FROM compared
