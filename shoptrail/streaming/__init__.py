"""Structured Streaming jobs over incoming log and activity files.

Device clocks can be off by weeks or years, so no job uses a watermark or drops late rows. Aggregated
state is kept in Spark's state store. State that would span the full history is kept in Parquet
tables, from which each micro-batch reads only the affected days.
"""
