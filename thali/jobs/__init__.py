"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as Parquet files. Jobs
over the star share one build per session and input folder.
"""
