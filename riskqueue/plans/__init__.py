"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that publish tables, models or reports also take `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules provide independent reference
implementations in DuckDB SQL, which the tests compare the jobs against.
"""
