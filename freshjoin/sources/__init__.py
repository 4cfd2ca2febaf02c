"""Data sources: Parquet files, stored tables, relational databases and the catalog."""
