"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. A query that demonstrates a job runs it on new tables in a scratch
directory under ``spark.checkpoint.dir`` and returns the output written there.

Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
