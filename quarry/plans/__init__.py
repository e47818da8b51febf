"""Ready-made jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that must persist results write them under a fresh folder of the
session's checkpoint root and return the written table.  Constants ending in
``_SQL`` state the same results as DuckDB SQL over views named like the
tables; the test suite compares both.
"""
