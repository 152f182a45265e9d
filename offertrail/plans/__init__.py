"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each passes the directory's tables to an operator or a job. Queries that write output accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries with an exact result have a DuckDB SQL equivalent in ``<name>.sql`` next to the function.
That file is the reference definition of the result, and the tests validate the query against it.
"""
