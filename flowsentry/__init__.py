"""Network-attack monitoring on Apache Spark.

Capture files are published as flow messages, a random forest classifies each flow, and the
predictions are aggregated into per-server rates, accuracy metrics and threat reports.
"""
