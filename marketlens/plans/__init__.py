"""Named jobs over the landed tables.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame; the
write-side jobs take an output location as well. Oracle SQL constants (DuckDB
dialect, tables registered as views under their names) sit next to the query
they state and are used by the tests.
"""
