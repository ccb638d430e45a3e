"""Batch jobs.

Every job is a function ``job(spark, data_dir) -> DataFrame``. Jobs that write output also take an
``output_dir``, which defaults to a temporary directory that exists for the lifetime of the Spark application.
Each ``*_sql`` module holds reference queries in plain DuckDB SQL, used to test the corresponding jobs.
"""
