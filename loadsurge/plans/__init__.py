"""Jobs over a folder of meter tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Reference SQL constants beside a job state the same result in plain SQL over
the tables registered as views under their own names; the tests run them in
DuckDB and compare.
"""
