"""Data sources and sinks: schemas, Parquet, CSV, catalog tables and keyed tables."""
