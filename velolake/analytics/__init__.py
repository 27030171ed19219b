"""Reports on staged trips: dashboard metrics and station, fleet, route and geospatial analytics."""
