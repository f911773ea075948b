"""Predefined queries over a folder of standard tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``NAME.parquet`` per table, and
returns a DataFrame. Any output files are written to a new folder under ``spark.checkpoint.dir``.
A ``NAME_SQL`` constant next to a query contains the equivalent DuckDB SQL.
"""
