"""Prebuilt jobs for an article search service. Each job is a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables described in :mod:`vicinal.jobs.tables`. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Unless documented otherwise, a job returns one row per hit as ``(request_id, rank, pk, score)``,
with 10 hits per request. Requests and documents without a valid vector are excluded.

Each module has a companion ``*_sql`` module that expresses its exactly defined results in DuckDB
SQL. The tests use these queries as an independent reference implementation.
"""
