"""Whole jobs over the project's tables.

Each job is a function ``(spark, base_dir, ...) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result lazily (or, for jobs
that write, the table it wrote, read back). Reference SQL for DuckDB sits
beside the job it checks.
"""
