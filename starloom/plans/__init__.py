"""Batch jobs, grouped by domain.

Each job is a function of ``(spark, source_dir)`` that reads the raw tables it needs and returns its
result. It is defined alongside its transformations, which take DataFrames and tables. Where the result
can be expressed in SQL, a ``.sql`` file provides the reference query in DuckDB's dialect.
"""
