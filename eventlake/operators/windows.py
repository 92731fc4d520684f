"""Event-time windows and activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_sessions(df: DataFrame, group: str, ts: str, gap_minutes: int,
                      bucket_minutes: int = 60) -> DataFrame:
    """Split each group's rows into sessions separated by ``gap`` of silence.

    A row starts a new session when its time is ``gap`` or more after the
    latest time seen before it in its group; a session ends ``gap`` after its
    last row.  Work is done in two phases so that a group holding a large
    share of all rows is not sorted in one task:

    1. sessions inside each (group, time bucket), a grouped
       ``session_window`` whose keys spread a hot group over its buckets;
    2. the partial sessions, a handful per bucket, are chained per group in
       time order and merged when they lie within ``gap`` of each other.
    """
    # Spark merges a row into a session when it lies at or before the
    # session's end, so a gap one microsecond shorter makes "exactly the gap
    # later" start a new session, as the rule above says.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    rows = df.where(F.col(ts).isNotNull() & F.col(group).isNotNull())
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_minutes * 60_000_000)).alias("_bucket")
    partial = (rows.groupBy(group, bucket, F.session_window(ts, gap).alias("s"))
               .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                    F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(group).orderBy("first_ts", "last_ts")
    prev_last = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = partial.withColumn(
        "new_session",
        F.when(prev_last.isNull() | (F.col("first_ts") >= prev_last + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1)
        .otherwise(0))
    numbered = starts.withColumn("sid", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(group, "sid")
            .agg(F.min("first_ts").alias("session_start"),
                 (F.max("last_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                 F.sum("n").alias("deliveries"))
            .drop("sid"))
