"""Predefined queries that run the analyses, jobs and streams on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a scratch
warehouse in the session's shared directory. Where a result can be expressed in SQL, the sibling ``*_sql``
module holds the DuckDB reference SQL in a constant named after the query, and the tests compare the two.
"""
