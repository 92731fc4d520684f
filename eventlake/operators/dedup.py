"""Deduplication strategies over keyed event rows.

All of them are expressed as keyed aggregations (``min``/``max`` of a struct
whose first fields are the ordering), never as a window partitioned by key:
aggregations combine partially on the map side, so a key that holds a third
of all rows is reduced to one row per input partition before the shuffle,
where a window would pull every row of that key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row smallest by ``order``.

    Rows tied on ``order`` resolve to one of them.  Output columns are
    ``key``, the ``order`` columns and ``keep``.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(keep)])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(packed).alias("_row"))
            .select(key, *[F.col("_row").getField(c).alias(c) for c in list(order) + list(keep)]))


def last_per_key(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row greatest by ``order``.

    Nulls in an ordering column rank below every value, so a row without an
    event time is older than any row with one.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(keep)])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias("_row"))
            .select(key, *[F.col("_row").getField(c).alias(c) for c in list(order) + list(keep)]))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, nested too)."""
    return df.dropDuplicates()


def version_history(df: DataFrame, key: str, version_time: str, body: str) -> DataFrame:
    """Every distinct (key, time, body) version with its validity interval.

    ``valid_to`` is the next later ``version_time`` of the same key.  It is
    found over the distinct (key, time) pairs, whose number per key is bounded
    by the number of loads rather than by data volume, and joined back on the
    pair so that a hot key is spread over its load times.
    """
    versions = df.where(F.col(key).isNotNull()).select(key, version_time, body).dropDuplicates()
    times = versions.select(key, version_time).dropDuplicates()
    w = Window.partitionBy(key).orderBy(version_time)
    nxt = times.withColumn("valid_to", F.lead(version_time).over(w))
    return (versions.join(nxt, [key, version_time])
            .select(key, body, F.col(version_time).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def keyed(df: DataFrame, key_expr: Column, name: str = "event_key") -> DataFrame:
    """Add the resolved key column."""
    return df.withColumn(name, key_expr)
