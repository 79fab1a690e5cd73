"""Built-in queries, each a function ``(spark, data_dir) -> DataFrame`` over a landing directory.

Queries that write tables create a new warehouse in the shared directory, seeded from the landed
exports, and return the written data. The landing directory is never modified.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides an independent reference
implementation for DuckDB.
"""
