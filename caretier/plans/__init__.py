"""Runnable jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir`` and write each output to its own subdirectory. If
``out_dir`` is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
