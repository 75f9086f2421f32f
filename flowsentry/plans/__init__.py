"""Predefined queries over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
job or stream give it a scratch folder under ``spark.checkpoint.dir`` and report on its output.
"""
