"""Prebuilt analyses of the retail data model.

Each analysis takes a SparkSession and a data directory and returns a DataFrame. Those that also write files
accept an `output` directory, which defaults to a new path in shared storage. Modules ending in `_sql`
contain equivalent DuckDB SQL queries, used to validate the results independently.
"""
