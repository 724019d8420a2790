"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The directory contains ``<table>.parquet`` for the warehouse tables, the export archive and the raw
feeds. It is treated as read-only: jobs write to a new directory under ``spark.checkpoint.dir``.
"""
