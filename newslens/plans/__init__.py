"""The named queries. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Queries
that must leave a table behind write it under the session's work folder
(``spark.checkpoint.dir``) and return the written table.
"""
