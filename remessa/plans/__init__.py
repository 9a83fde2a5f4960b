"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<name>.parquet`` per input table. Jobs that publish tables write them below
the session's shared folder (``spark.checkpoint.dir``), in ``tables/``.
"""
