"""Predefined reports over a folder of Parquet tables.

Each report takes ``(spark, data_dir)`` and returns a DataFrame. Reports that persist output
write it to ``out_dir``, which defaults to a session-scoped scratch folder.
"""
