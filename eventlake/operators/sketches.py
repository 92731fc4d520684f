"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both merge
partial sketches across partitions.  Heavy hitters use its frequent-items
sketch (``approx_top_k``), which merges in the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, rel_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rel_error``."""
    return F.approx_count_distinct(col, rsd=rel_error)


def approx_quantiles(col: str | Column, quantiles: list[float], rank_error: float = 0.01) -> Column:
    """Quantiles whose rank error is at most ``rank_error`` (values from the data)."""
    accuracy = max(int(math.ceil(10.0 / rank_error)), 10000)
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float, max_error_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with estimates.

    Guarantees: every key with share >= ``min_share`` is reported, no key
    with share < ``min_share - max_error_share`` is, and each estimate is
    within ``max_error_share * N`` of the true count.  Spark's frequent-items
    sketch is off by at most 3.5 / tracked items of all rows; it is merged
    across tasks, so memory depends on the error alone.
    """
    # Half the allowed error: an estimate then stays on the right side of the threshold between the two shares.
    tracked = 1 << math.ceil(math.log2(7.0 / max_error_share))
    most = math.ceil(1.0 / (min_share - max_error_share))  # no more keys than this can be reported
    top = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n"),
                                               F.call_function("approx_top_k", F.col(key), F.lit(most),
                                                               F.lit(tracked)).alias("top"))
    return (top.select("n", F.explode("top").alias("e"))
            .where(F.col("e.count") >= (min_share - max_error_share / 2) * F.col("n"))
            .select(F.col("e.item").alias("event_key"), F.col("e.count").alias("est_deliveries")))
