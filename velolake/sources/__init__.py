"""Data sources and sinks: the drop folder, Parquet datasets and the warehouse."""
