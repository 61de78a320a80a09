"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Passing the directory of an earlier attempt resumes that attempt.

Each module's companion ``<module>_sql.py`` holds equivalent DuckDB queries used by the tests.
"""
