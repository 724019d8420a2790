"""Data sources and sinks: export files, raw feeds, Parquet tables and the warehouse."""
