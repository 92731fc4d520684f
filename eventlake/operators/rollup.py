"""Daily and per-group rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_counts(clean: DataFrame, date_col: Column, key: str = "event_id") -> DataFrame:
    """Gold: per date, clean rows and distinct keys (equal when keys are unique)."""
    return (clean.groupBy(date_col.alias("event_date"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct(key).alias("unique_events")))


def ordered_by_date(gold: DataFrame) -> DataFrame:
    """Daily counts in chronological order (dates are unique, so it is total)."""
    return gold.orderBy("event_date")
