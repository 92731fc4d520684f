"""Reading the input tables of a data folder.

Every input is one Parquet table per name under a root folder.  Reads name
only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed raw layer: one row per delivered record."""
    return read_table(spark, root, "raw_events")
