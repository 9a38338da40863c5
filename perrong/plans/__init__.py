"""Ready jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, root, **params)`` where ``root`` is the folder that
holds the tables (``<root>/<table>.parquet``).  Where a job's answer can be
stated in SQL, the module also carries that SQL as a constant; the test suite
runs it on DuckDB over the same tables and compares.
"""
