"""Predefined queries over a data directory (see :mod:`rankweave.sources.tables`).

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output
take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a query with default settings can be expressed in SQL, it is followed by a ``*_SQL`` constant.
This is an independent reference implementation for tests, in DuckDB SQL, and never runs on Spark.
"""
