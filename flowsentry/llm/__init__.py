"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Scoring operators return a narrow
table of result columns; filtering and mixing operators return input rows unchanged, including any
extra columns. Intermediate tables are written to ``spark.checkpoint.dir``, so every operator
tolerates executor loss. Nothing else in flowsentry depends on this package.
"""
