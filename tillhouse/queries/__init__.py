"""Entry points for all jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the seven raw tables and ``landing_files``, each as a Parquet dataset. Queries that write
tables use a new warehouse in the scratch directory and return the results read back from it.
"""
