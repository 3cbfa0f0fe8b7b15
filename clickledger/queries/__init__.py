"""Job entry points that take ``(spark, data_dir)``, configured for one shop and a directory of Parquet tables.

Monetary values are returned as doubles, and jobs that write output default to a new scratch directory. Where a result
can be expressed in SQL, ``sql/<name>.sql`` is an independent DuckDB reference query, and the tests compare the two.
"""
