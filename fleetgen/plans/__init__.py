"""Named queries: functions that take a SparkSession and the input tables, usually as a directory.

Each query applies operators and jobs to the tables and returns its measures as doubles. Queries
that write data take an ``output`` directory, defaulting to a new one under ``spark.checkpoint.dir``.

If a query can be expressed in plain SQL, an adjacent file of the same name holds a DuckDB
reference implementation, and the tests validate the query's result against it.
"""
