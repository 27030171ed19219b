"""The trip schema and its CSV header mappings for the legacy and current layouts."""

# Trip columns and their types, in table order. Timestamps are wall-clock, with no time zone.
TRIP_TYPES = {
    "tripduration": "bigint",
    "starttime": "timestamp_ntz",
    "stoptime": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
    "bikeid": "bigint",
    "usertype": "string",
    "birth_year": "int",
    "gender": "int",
    "ride_id": "string",
    "rideable_type": "string",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

# Accepted CSV headers (trimmed and lowercased) for each trip column.
HEADERS = {
    "tripduration": ("tripduration",),
    "starttime": ("starttime", "start time", "started_at"),
    "stoptime": ("stoptime", "stop time", "ended_at"),
    "start_station_id": ("start station id", "start_station_id"),
    "start_station_name": ("start station name", "start_station_name"),
    "start_station_latitude": ("start station latitude", "start_lat"),
    "start_station_longitude": ("start station longitude", "start_lng"),
    "end_station_id": ("end station id", "end_station_id"),
    "end_station_name": ("end station name", "end_station_name"),
    "end_station_latitude": ("end station latitude", "end_lat"),
    "end_station_longitude": ("end station longitude", "end_lng"),
    "bikeid": ("bikeid",),
    "usertype": ("usertype", "member_casual"),
    "birth_year": ("birth year",),
    "gender": ("gender",),
    "ride_id": ("ride_id",),
    "rideable_type": ("rideable_type",),
}
COLUMN_BY_HEADER = {
    header: column for column, headers in HEADERS.items() for header in headers
}
