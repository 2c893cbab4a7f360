"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use ``out`` if given, or a new directory under ``spark.checkpoint.dir``; the
data directory is never modified. Each module has a companion ``<module>_sql.py`` with DuckDB SQL
reference implementations of its exact queries, which the tests compare results against.
"""
