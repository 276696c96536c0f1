"""tidemark: cumulative tables, Type 2 histories and activity arrays on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
``pyspark.sql.functions``; jobs in :mod:`tidemark.plans` bind operators to
tables and to partitioned state stored as Parquet.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
