"""Built-in jobs for a payroll warehouse, covering each type of load, repair and validation.

Each job is a function that takes ``(spark, data_dir)``. It reads ``<data_dir>/<name>.parquet``
without modifying the input, and writes its targets to a new directory under
``spark.checkpoint.dir``. It returns either a report or the contents of the target.

A job's ``<JOB>_SQL`` constant defines its expected result as a DuckDB query over the same tables.
The tests compare each job's output against that query.
"""
