"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write files accept ``output_dir`` and write to a subdirectory named after the job. If it is omitted,
each call uses a new directory under the session's ``spark.checkpoint.dir``.

The ``*_sql`` modules provide DuckDB reference queries that the tests use to verify the jobs with exact results.
"""
