"""Ready-to-run jobs and reports. Each plan is a function that takes a Spark session and a data directory.

Plans treat the data directory as read-only. Those that modify staging write to the store at
`store_dir` if given, or otherwise to a new store under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB queries, which the tests use as a
reference.
"""
