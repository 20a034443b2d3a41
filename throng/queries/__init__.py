"""Predefined queries for the census office.

Each query takes a SparkSession and either the directory of the office's Parquet tables or an input file path,
and returns a DataFrame. Queries only bind the library to the office's columns and policies. Any output files
are written to a new directory under `spark.checkpoint.dir`. A `<name>_sql` module is a DuckDB SQL reference
implementation of `<name>`, independent of the Spark code, and the tests compare their results.
"""
