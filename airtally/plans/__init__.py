"""Predefined plans that run each report and job against a dataset directory.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the
Parquet tables of :class:`airtally.sources.dataset.Dataset`. A job that writes tables gets a new
directory under ``spark.checkpoint.dir``, and its result is read back from there.

The ``*_SQL`` constant below a function is the equivalent DuckDB query, over views named
after the tables. The tests compare the two results.
"""
