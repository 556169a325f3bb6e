"""Predefined queries: each takes a SparkSession and an input folder and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB SQL equivalents of the queries in module ``x``, where SQL
can express them. Queries that write files use a new subfolder of the shared scratch folder.
"""
