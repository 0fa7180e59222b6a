"""Named queries over a folder of raw tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
folder under ``spark.checkpoint.dir`` and return the written data.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference
implementation. The tests compare the two results; Spark never runs that SQL.
"""
