"""Predefined jobs and reports over a directory of input tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module holds DuckDB reference queries that independently verify the corresponding plans.
"""
