"""Predefined queries that run the jobs against a directory of Parquet tables.

Each function takes a SparkSession and the input directory, and returns a DataFrame. Queries that
write data create a new warehouse in the cluster's shared directory and read their result back
from it. The input directory is never modified.

Each `..._SQL` constant defines the expected result of the function below it in DuckDB SQL, using
views named after the tables. The tests compare the two results.
"""
