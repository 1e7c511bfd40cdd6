"""Predefined queries that expose each job and report as a ``(spark, data_dir) -> DataFrame`` function.

``data_dir`` is a read-only ``ParquetFolder`` of the shop's tables. Jobs that modify tables run on copies in a
scratch warehouse, and their queries return the data stored there after the job.

Each constant ending in ``_SQL`` is the DuckDB SQL equivalent of the query above it, over the same tables.
The tests compare the two results.
"""
