"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans only wire tables to operators and jobs. Any data they persist is written to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with DuckDB reference queries for the tests.
"""
