"""Data sources: Parquet, CSV, JDBC and the shared working directory."""
