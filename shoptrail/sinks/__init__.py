"""Data sinks: Parquet, CSV and JDBC."""
