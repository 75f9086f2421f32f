"""Parquet storage for results that stays consistent when a job is interrupted."""
