"""Entry points that take ``(spark, data_dir)`` and run each job or report on an input snapshot.

A snapshot is a directory with one Parquet table per input; see ``snapshot.Snapshot``. Jobs write
to a new warehouse in the shared scratch folder and never modify the snapshot. The ``.sql``
files are DuckDB reference implementations of most queries, which the tests compare against.
"""
