"""What the text operators share: the word pattern and running totals over large groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8.  ``bytes.split`` breaks at exactly the white space of ``WORD``."""
    return text.encode().split() if text else []


def count_words(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(df: DataFrame, group: str, key: str, size: str, rows: int, name: str) -> DataFrame:
    """Add the total ``size`` of the rows before each row of its group, in an order given by hashes of ``key``.

    ``key`` identifies a row.  The order is random in effect but the same in
    every run.  Each group is dealt into about sqrt(rows) buckets; a row's
    total is its bucket's offset plus the total within the bucket.  So no task
    sorts more than about sqrt(rows) rows of one group, even if that group
    holds most of the table.  Null is a group like any other.
    """
    buckets = max(1, math.isqrt(rows))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = (df.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")).agg(F.sum(size).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(Window.partitionBy("_group").orderBy("_at")) - F.col("_sum")))
    inner = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(F.lit(1), F.col(key)), key)
    return (df.withColumn("_inner", F.sum(size).over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn(name, F.col("_inner") + F.col("_before"))
            .drop("_bucket", "_group", "_at", "_sum", "_before", "_inner"))
