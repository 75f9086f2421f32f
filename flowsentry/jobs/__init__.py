"""Batch jobs that connect operators to their output locations."""
