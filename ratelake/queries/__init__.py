"""Predefined jobs with the signature ``(spark, data_dir) -> DataFrame`` that run on a folder of Parquet tables.

The ``*_sql`` modules define equivalent queries in DuckDB SQL; the tests compare the results.
"""
