"""Batch jobs: each reads the landed tables in ``data_dir``, applies operators and returns a DataFrame.

Jobs that write tables take a ``target`` directory. If it is omitted, they write to scratch storage that lasts for the
lifetime of the Spark application. Each job module has a companion ``*_sql`` module with DuckDB SQL reference
queries, which the tests use to verify the job's output.
"""
