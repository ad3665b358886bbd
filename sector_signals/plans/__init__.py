"""Named queries: functions that take ``(spark, data_dir)`` and compose tables, operators and jobs.

Queries that write data accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference SQL for the matching query module. The
tests compare its results with Spark's.
"""
