"""Built-in queries over an archive folder. Each is a function of `(spark, archive)` that returns a DataFrame.

A query that runs a job does so in a new workspace under the checkpoint folder and reads from the job's stored output.
Where a query has a SQL equivalent, `<NAME>_SQL` defines it in DuckDB's dialect, and the tests compare the two results.
"""
