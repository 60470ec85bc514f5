"""Shipment reporting on Spark: a published shipment listing and its supporting data pipelines.

Every job is a function `job(spark, source, **options)` that returns a DataFrame. `source` is a
folder of Parquet tables, a `Database`, or a mapping from table names to DataFrames.
"""

from waybook.sources.tables import Database

__all__ = ["Database"]
