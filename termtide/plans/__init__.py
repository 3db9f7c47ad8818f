"""Predefined queries. Each takes ``(spark, data_dir)``, runs a job on the directory's tables and returns the result.

Jobs write any output to scratch space. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL for the queries that can be expressed in SQL.
"""
