"""Named jobs.

Each job is a function ``job(spark, folder)`` that reads the tables it needs
from ``folder`` (one ``<name>.parquet`` per table) and returns a DataFrame.
Jobs whose result can be stated in SQL carry that SQL as a module constant
ending in ``_SQL``; it runs on DuckDB over the same tables, registered as
views under their names, and the test suite compares the two.
"""
