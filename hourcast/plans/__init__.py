"""Jobs and reports over the input tables, each a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``. The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; the
tests run them in DuckDB and compare.
"""
