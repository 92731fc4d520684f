"""Judge captured URLs by the block and allow lists that were in force when they were fetched.

List entries are dated: a host is added to a list, and may be removed and added
again later.  The events of an entry become intervals of validity.  A capture
meets the entries of its host and of all parent domains that were valid at its
fetch time; an allow entry beats a block entry on the same or a wider domain, and
the narrowest domain decides.

The as-of join is an equality join on domain and period, as intervals are listed
once for every period that they touch.  So a capture is compared only with the
intervals of its own month, and never with the whole history of a busy domain.

A capture without a usable host or fetch time is never blocked.  Entries without a
host, list or date are ignored.  Of events on one entry at one time, adding wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_S = 30 * 86_400


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``since`` to ``until`` (exclusive, null: still valid) from events ``list, host, action, dated``."""
    events = entries.where(F.col("list").isNotNull() & F.col("host").isNotNull() & F.col("dated").isNotNull()).groupBy(
        "list", F.rtrim(F.lower("host"), F.lit(".")).alias("domain"), F.col("dated").alias("since")).agg(
        F.max(F.coalesce(F.col("action") == "add", F.lit(False))).alias("valid"))
    own = Window.partitionBy("list", "domain").orderBy("since")
    turns = events.withColumn("before", F.lag("valid").over(own)).where(~F.col("before").eqNullSafe(F.col("valid")))
    return turns.withColumn("until", F.lead("since").over(own)).where("valid").select("list", "domain", "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and what decided it: ``list``, ``domain`` and ``since``, null if no entry was valid.

    ``captures`` has a unique ``page_id``, ``url`` and ``fetched_at``.
    """
    period = lambda at: F.floor(F.unix_timestamp(at) / PERIOD_S)
    last = F.lit(captures.agg(F.max("fetched_at")).first()[0]).cast("timestamp")  # open intervals need not reach further
    listed = validity(entries).where(F.col("since") <= last).withColumn(
        "period", F.explode(F.sequence(period(F.col("since")), period(F.least("until", last)))))
    host = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    asked = captures.select("page_id", "fetched_at", host_of(F.col("url")).alias("host")).where("host is not null").select(
        "page_id", "fetched_at", F.explode(domains).alias("domain"), period(F.col("fetched_at")).alias("period"))
    met = asked.join(listed, ["domain", "period"]).where(
        (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    verdict = met.groupBy("page_id").agg(F.max(F.struct(
        F.length("domain").alias("width"), (F.col("list") == "allow").alias("allowed"), "list", "domain", "since")).alias("v"))
    return captures.join(verdict, "page_id", "left").select(
        captures["*"], F.coalesce(~F.col("v.allowed"), F.lit(False)).alias("blocked"), "v.list", "v.domain", "v.since")
