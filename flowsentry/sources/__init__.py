"""Data sources: Parquet tables, CSV files, message topics and replays."""
