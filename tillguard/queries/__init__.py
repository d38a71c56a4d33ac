"""Predefined entry points of the form ``query(spark, data_dir)`` over a folder of Parquet extracts.

Queries that run a job use a new warehouse inside the shared scratch folder and return the job's stored output.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
