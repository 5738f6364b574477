"""Batch jobs and reports.

Each module starts with its job entry points, which take ``(spark, data_dir, work_dir=None, ...)`` and read their input
from a ``Warehouse``. These are followed by the transformations, which accept DataFrames from any source. A module
``x_sql`` contains the DuckDB reference queries that the tests compare with the results of module ``x``.
"""
