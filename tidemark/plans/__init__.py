"""Queries and jobs: operators bound to named tables and to stored state.

Query functions take ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet file or folder per table, and return a DataFrame without running it.
Job functions also take the paths of the state tables they read and write.
"""
