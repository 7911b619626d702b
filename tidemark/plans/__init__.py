"""Jobs and named queries built from the operators.

``tidemark.plans.tables`` reads the feed tables from a folder of Parquet files; the other
modules define one function per named query, each taking ``(spark, root)``.
"""
