"""Reports and clean-layer variants computed from the raw table.

Every function takes ``(spark, data_root)`` and reads ``raw_events`` (and,
for rule reports, ``quality_rules``) from that folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.keys import key_format, resolve_key, source_file
from eventlake.functions.timeutil import seconds_between, utc_date
from eventlake.operators import dedup, quality, sketches, windows
from eventlake.operators.components import connected_components
from eventlake.plans import clean as clean_plans
from eventlake.session import new_work_dir, stored
from eventlake.sources.tables import raw_events, read_table
from eventlake.streaming import jobs as streams
from eventlake.streaming.replay import replay


def _key():
    """Resolved event key: event_id, else id."""
    return resolve_key("event_id", "id")


def _day():
    """UTC calendar date of the load."""
    return utc_date("ingested_at")


def _source():
    """Producing source as stored (null payload or source form one group)."""
    return F.col("payload").getField("source")


# --- clean and daily layers -------------------------------------------------

def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean layer, strict mode: first delivery wins; the first load with a keyless row stops the stream."""
    table = new_work_dir(spark, "silver")
    try:
        replay(raw_events(spark, root), "ingested_at",
               lambda raw: streams.start_silver(raw, table, f"{table}-checkpoint", strict=True))
    except StreamingQueryException as e:
        if "event_id_not_null" not in str(e):
            raise
    return streams.read_clean(spark, table, raw_events(spark, root))


def silver_events_skip_keyless(spark: SparkSession, root: str) -> DataFrame:
    """Clean layer, recovery mode: keyless rows are set aside and counted per load, first delivery wins."""
    table = new_work_dir(spark, "silver")
    replay(raw_events(spark, root), "ingested_at",
           lambda raw: streams.start_silver(raw, table, f"{table}-checkpoint", strict=False))
    return streams.read_clean(spark, table, raw_events(spark, root))


def gold_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of clean events by UTC processing date."""
    return clean_plans.gold(clean_plans.clean_key_times(raw_events(spark, root)))


def gold_daily_counts_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts in chronological order."""
    return clean_plans.gold_ordered(clean_plans.clean_key_times(raw_events(spark, root)))


def daily_counts_in_zone(spark: SparkSession, root: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Daily counts of clean events with day boundaries in a reporting zone."""
    return clean_plans.gold(clean_plans.clean_key_times(raw_events(spark, root)), zone=zone)


def gold_from_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts over a clean table in which each key's latest load wins."""
    return clean_plans.gold(clean_plans.clean_key_times(raw_events(spark, root), latest=True))


def merge_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Clean table that a stream keeps by upserts: the latest delivery of each key wins."""
    table = new_work_dir(spark, "latest")
    replay(raw_events(spark, root), "ingested_at",
           lambda raw: streams.start_upsert_latest(raw, table, f"{table}-checkpoint"))
    return streams.current_upsert_target(spark, table)


def streaming_gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts that a stream keeps, updating only the dates each batch touches."""
    table = new_work_dir(spark, "daily_counts")
    replay(raw_events(spark, root), "ingested_at",
           lambda raw: streams.start_gold_incremental(raw, table, f"{table}-checkpoint"))
    return streams.read_incremental_gold(spark, table)


def silver_partitioned_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Clean table stored with one folder per processing date, read back."""
    clean = clean_plans.clean_first_seen(raw_events(spark, root)).withColumn("event_date", utc_date("processed_at"))
    path = new_work_dir(spark, "silver_by_date")
    clean.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select("event_id", "payload", "source_file", "processed_at", "event_date")


# --- key and delivery reports ----------------------------------------------

def daily_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries per UTC processing day, repeats and keyless rows included."""
    return raw_events(spark, root).groupBy(_day().alias("event_date")).agg(F.count(F.lit(1)).alias("event_count"))


def daily_unique_events(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null keys per UTC processing day."""
    return (raw_events(spark, root).groupBy(_day().alias("event_date"))
            .agg(F.count_distinct(_key()).alias("unique_events")))


def counts_by_source_daily(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct keys per (day, producing source)."""
    return (raw_events(spark, root).groupBy(_day().alias("event_date"), _source().alias("source"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct(_key()).alias("distinct_keys")))


def key_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: deliveries, distinct keys, first-time keys and the running key total."""
    raw = raw_events(spark, root).select(_day().alias("event_date"), _key().alias("k"))
    per_day = raw.groupBy("event_date").agg(F.count(F.lit(1)).alias("deliveries"),
                                            F.count_distinct("k").alias("distinct_keys"))
    first_day = raw.where(F.col("k").isNotNull()).groupBy("k").agg(F.min("event_date").alias("event_date"))
    new = first_day.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_keys"))
    out = (per_day.join(new, "event_date", "left")
           .withColumn("new_keys", F.coalesce("new_keys", F.lit(0)).cast("bigint")))
    w = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cumulative_keys", F.sum("new_keys").over(w).cast("bigint")).select(
        "event_date", "deliveries", "distinct_keys", "new_keys", "cumulative_keys")


def top_redelivered_keys(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most delivered keys (ties by key in code-point order), ranked."""
    counts = (raw_events(spark, root).select(_key().alias("event_key")).where(F.col("event_key").isNotNull())
              .groupBy("event_key").agg(F.count(F.lit(1)).alias("deliveries")))
    top = counts.orderBy(F.desc("deliveries"), F.asc("event_key")).limit(n)
    w = Window.orderBy(F.desc("deliveries"), F.asc("event_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_key", "deliveries")


def file_redelivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: keyless rows, rows whose key an earlier load delivered, new rows.

    Rows are first counted per (file, key, load), so a key repeated in
    thousands of rows reaches the join with its first load as a handful of
    pre-aggregated rows instead of one per delivery.
    """
    raw = raw_events(spark, root)
    first = (raw.select(_key().alias("k"), "ingested_at").where(F.col("k").isNotNull())
             .groupBy("k").agg(F.min("ingested_at").alias("first_at")))
    pre = (raw.where(F.col("_metadata").isNotNull())
           .groupBy(F.col("_metadata.file_path").alias("source_file"), _key().alias("k"), "ingested_at")
           .agg(F.count(F.lit(1)).alias("n")))
    j = pre.join(first, "k", "left")
    known = F.col("k").isNotNull() & (F.col("first_at") < F.col("ingested_at"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return (j.groupBy("source_file")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 rows_where(F.col("k").isNull()).alias("keyless_rows"),
                 rows_where(known).alias("known_key_rows"),
                 rows_where(F.col("k").isNotNull() & ~known).alias("new_key_rows")))


def value_stats_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, source): count, sum, min, max and mean of payload.value."""
    v = F.col("payload").getField("value")
    return (raw_events(spark, root).groupBy(_day().alias("event_date"), _source().alias("source"))
            .agg(F.count(v).alias("value_rows"), F.sum(v).alias("sum_value"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"), F.avg(v).cast("double").alias("avg_value")))


def daily_volume_anomalies(spark: SparkSession, root: str, trailing_days: int = 7,
                           sigmas: float = 3.0) -> DataFrame:
    """Days on which a source's deliveries depart from its trailing week by > 3 sigma."""
    raw = raw_events(spark, root)
    counts = raw.groupBy(_source().alias("source"), _day().alias("event_date")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    bounds = raw.agg(F.min(_day()).alias("lo"), F.max(_day()).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return counts.select("source", "event_date", "deliveries",
                             F.lit(None).cast("double").alias("trailing_mean"),
                             F.lit(None).cast("double").alias("trailing_std"),
                             F.lit(False).alias("is_anomaly"))
    # Dense calendar per source: generated from each source's own row, so the
    # grid is sources x days without a join of two unrelated tables.
    grid = (counts.select("source").distinct()
            .select("source", F.explode(F.sequence(F.lit(bounds.lo), F.lit(bounds.hi))).alias("event_date"))
            .alias("g"))
    c = counts.alias("c")
    dense = (grid.join(c, F.col("g.source").eqNullSafe(F.col("c.source"))
                       & (F.col("g.event_date") == F.col("c.event_date")), "left")
             .select(F.col("g.source").alias("source"), F.col("g.event_date").alias("event_date"),
                     F.coalesce(F.col("c.deliveries"), F.lit(0)).alias("deliveries")))
    w = Window.partitionBy("source").orderBy("event_date").rowsBetween(-trailing_days, -1)
    out = (dense.withColumn("trailing_mean", F.avg("deliveries").over(w).cast("double"))
           .withColumn("trailing_std", F.stddev_pop("deliveries").over(w).cast("double")))
    anomaly = F.coalesce(F.abs(F.col("deliveries") - F.col("trailing_mean")) > F.lit(sigmas) * F.col("trailing_std"),
                         F.lit(False))
    return (out.withColumn("is_anomaly", anomaly)
            .where((F.col("deliveries") > 0) | F.col("is_anomaly"))
            .select("source", "event_date", F.col("deliveries").cast("bigint"), "trailing_mean",
                    "trailing_std", "is_anomaly"))


def key_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys per key shape (missing, empty, sentinel, padded, uuid, ...)."""
    k = raw_events(spark, root).select(_key().alias("k"))
    return (k.groupBy(key_format(F.col("k")).alias("key_format"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("k").alias("distinct_keys")))


def field_completeness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows and the number of rows in which each field is filled."""
    p = F.col("payload")
    return (raw_events(spark, root).groupBy(_day().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count("event_id").alias("event_id_filled"),
                 F.count("id").alias("id_filled"), F.count("payload").alias("payload_filled"),
                 F.count(p.getField("source")).alias("source_filled"),
                 F.count(p.getField("value")).alias("value_filled"),
                 F.count(p.getField("x")).alias("x_filled"), F.count("ts").alias("ts_filled"),
                 F.count("_rescued_data").alias("rescued")))


def resolve_event_key(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row with its resolved key (event_id, else id)."""
    return raw_events(spark, root).select("event_id", "id", _key().alias("event_key"))


def dedup_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First load of each non-null event_id (event_id alone, no fallback), kept by a stream."""
    table = new_work_dir(spark, "first_seen")
    columns = ["event_id", "id", "payload", "ingested_at"]
    replay(raw_events(spark, root).select(*columns), "ingested_at", lambda raw: streams.start_first_seen(
        raw, "event_id", "ingested_at", table, f"{table}-checkpoint"))
    found = streams.read_batches(spark, table)
    return (raw_events(spark, root).where(F.lit(False)) if found is None else found).select(*columns)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest delivery per key by event time, then load time (null time is oldest)."""
    raw = raw_events(spark, root).select(_key().alias("event_key"), "ts", "ingested_at", "payload")
    return dedup.last_per_key(raw, "event_key", ["ts", "ingested_at"], ["payload"]).select(
        "event_key", "payload", "ts", "ingested_at")


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each event with the interval it was the latest."""
    raw = raw_events(spark, root).select(_key().alias("event_key"), "ingested_at", "payload")
    return dedup.version_history(raw, "event_key", "ingested_at", "payload")


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once and whether the redeliveries changed the payload."""
    raw = raw_events(spark, root).select(_key().alias("event_key"), "ingested_at", "payload")
    return (raw.where(F.col("event_key").isNotNull()).groupBy("event_key")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("ingested_at").alias("batches"),
                 # Wrapping keeps a null payload as one distinct value.
                 F.count_distinct(F.struct("payload")).alias("distinct_payloads"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("deliveries") >= 2))


def fallback_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen both as a primary event_id and, on other rows, only as fallback id."""
    raw = raw_events(spark, root).select("event_id", "id")
    primary = raw.where(F.col("event_id").isNotNull()).groupBy(F.col("event_id").alias("event_key")).agg(
        F.count(F.lit(1)).alias("rows_by_event_id"))
    fallback = (raw.where(F.col("event_id").isNull() & F.col("id").isNotNull())
                .groupBy(F.col("id").alias("event_key")).agg(F.count(F.lit(1)).alias("rows_by_fallback")))
    return primary.join(fallback, "event_key")


def key_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keys linked transitively through rows carrying both an event_id and an id."""
    raw = raw_events(spark, root)
    edges = raw.where(F.col("event_id").isNotNull() & F.col("id").isNotNull()).select(
        F.col("event_id").alias("u"), F.col("id").alias("v"))
    comp = connected_components(edges)
    sizes = comp.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "root").select(F.col("node").alias("key"), F.col("root").alias("group_key"),
                                           "group_size")


def drop_exact_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with exact repeats (every column, nested too) collapsed to one."""
    return dedup.drop_exact_repeats(raw_events(spark, root))


# --- quality ----------------------------------------------------------------

def _rules(spark: SparkSession, root: str, **kw) -> list[quality.Rule]:
    return quality.load_rules(read_table(spark, root, "quality_rules"), **kw)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked, passed and failed for every enabled rule, in one scan."""
    return quality.count_report(raw_events(spark, root), _rules(spark, root))


def quality_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per (raw row, enabled rule it breaks)."""
    rules = _rules(spark, root)
    raw = raw_events(spark, root)
    flagged = quality.rule_flags(raw, rules)
    failing = F.array(*[F.when(~F.col(f"_ok_{i}"), F.struct(F.lit(r.name).alias("rule_name"),
                                                              F.lit(r.action).alias("action")))
                        for i, r in enumerate(rules)])
    return stored(flagged.select("event_id", "id", "ingested_at", source_file(raw.columns).alias("source_file"),
                                 F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("r"))
                  .select("r.rule_name", "r.action", "event_id", "id", "ingested_at", "source_file"), "rule-violations")


def rule_failure_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily failure rate of every enabled rule."""
    rules = _rules(spark, root)
    flagged = quality.rule_flags(raw_events(spark, root), rules).withColumn("event_date", _day())
    wide = flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(~F.col(f"_ok_{i}")).alias(f"f{i}") for i in range(len(rules))])
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule_name"), F.col(f"f{i}").alias("rows_failed"))
                        for i, r in enumerate(rules)])
    return (wide.select("event_date", "rows_checked", F.explode(entries).alias("e"))
            .select("event_date", "e.rule_name", "rows_checked", "e.rows_failed",
                    (F.col("e.rows_failed") / F.col("rows_checked")).cast("double").alias("failure_rate")))


def source_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per producing source: rows, keyless rows, rescued rows and rule-failing rows."""
    rules = _rules(spark, root, layer="bronze")
    flagged = quality.rule_flags(raw_events(spark, root), rules)
    any_fail = F.lit(False)
    for i in range(len(rules)):
        any_fail = any_fail | ~F.col(f"_ok_{i}")
    return (flagged.groupBy(_source().alias("source"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("event_id").isNull() & F.col("id").isNull()).alias("keyless_rows"),
                 F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"),
                 F.count_if(any_fail).alias("failing_rows")))


def apply_drop_rules(rows: DataFrame, rules: list[quality.Rule]) -> tuple[DataFrame, DataFrame]:
    """Store the rows that pass all ``rules``, and how many each rule removed; a row may break several."""
    observed, seen = quality.observe_rules(rows, rules, "drop_rules")
    keep = F.lit(True)
    for r in rules:
        keep = keep & r.ok()
    kept = stored(observed.where(keep), "kept-rows")
    counts = seen.get
    return kept, stored(rows.sparkSession.createDataFrame(
        [(r.name, counts["rows"] - counts[f"{r.name}__passed"]) for r in rules], "rule_name string, dropped_rows bigint"), "dropped-rows")


def raw_events_drop_rules(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows kept by every enabled bronze drop rule; the removals of each rule are stored beside them."""
    return apply_drop_rules(raw_events(spark, root), _rules(spark, root, layer="bronze", action="drop"))[0]


def event_day_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each load, the event days whose number of distinct keys it changed, with the number before and after."""
    table = new_work_dir(spark, "day_changes")
    rows = raw_events(spark, root).select(_key().alias("event_key"), "ts", "ingested_at")
    replay(rows, "ingested_at", lambda raw: streams.start_day_changes(
        raw, "event_key", "ts", "ingested_at", table, f"{table}-checkpoint"))
    return streams.read_day_changes(spark, table)


# --- event time ---------------------------------------------------------------

def _streamed_windows(rows: DataFrame, length: str, slide: str | None = None, by: list[str] | None = None) -> DataFrame:
    spark = rows.sparkSession
    table = new_work_dir(spark, "windows")
    replay(rows, "ingested_at", lambda raw: streams.start_window_counts(
        streams.window_counts(raw, "ts", length, slide, by), table, f"{table}-checkpoint"))
    return streams.read_window_counts(spark, table)


def hourly_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per one-hour event-time window, kept by a stream (no lateness cut-off)."""
    return _streamed_windows(raw_events(spark, root).select("ts", "ingested_at"), "1 hour")


def sliding_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per source, deliveries in one-hour windows sliding every fifteen minutes, kept by a stream."""
    raw = raw_events(spark, root).select("ts", "ingested_at", _source().alias("source"))
    return _streamed_windows(raw, "1 hour", "15 minutes", ["source"])


def _appended(rows: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a stream appends to a table when it gets ``rows`` in load order."""
    spark = rows.sparkSession
    table = new_work_dir(spark, "appended")
    replay(rows, "ingested_at", lambda raw: transform(raw).writeStream.format("parquet").option("path", table).option(
        "checkpointLocation", f"{table}-checkpoint").trigger(availableNow=True).start())
    return spark.read.parquet(table)


def dedup_within_watermark(spark: SparkSession, root: str, bound: str = "1 day") -> DataFrame:
    """Raw rows without the repeats of a key that arrive within a day of its first delivery.

    A row's time is ``ts``, or its load time if that is null.
    """
    time = F.coalesce("ts", "ingested_at").alias("event_time")
    rows = raw_events(spark, root).select(_key().alias("event_key"), time, "payload", "ingested_at").where(
        F.col("event_key").isNotNull())
    return _appended(rows, lambda raw: streams.dedup_within_watermark(raw, ["event_key"], "event_time", bound))


def event_time_daily_counts_watermarked(spark: SparkSession, root: str, delay: str = "1 day") -> DataFrame:
    """Daily counts by event time; a day is final, and stored, once the watermark has passed it."""
    rows = raw_events(spark, root).select("ts", "ingested_at")
    return _appended(rows, lambda raw: streams.event_time_daily_counts(raw, "ts", delay))


def source_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per source, activity sessions separated by at least thirty minutes of silence."""
    raw = raw_events(spark, root).select(_source().alias("source"), "ts")
    return windows.activity_sessions(raw, "source", "ts", 30).select(
        "source", "session_start", "session_end", "deliveries")


def late_event_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per processing day: how late event times are, and how many lie in the future."""
    raw = raw_events(spark, root).where(F.col("ts").isNotNull())
    lateness = seconds_between("ingested_at", "ts")
    return (raw.select(_day().alias("event_date"), lateness.alias("lat")).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows_with_ts"), F.count_if(F.col("lat") > 86400).alias("late_rows"),
                 F.count_if(F.col("lat") < 0).alias("future_rows"),
                 F.max("lat").alias("max_lateness_seconds"), F.min("lat").alias("min_lateness_seconds")))


# --- approximate ---------------------------------------------------------------

def approx_daily_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per processing day."""
    return (raw_events(spark, root).groupBy(_day().alias("event_date"))
            .agg(sketches.approx_distinct(_key(), 0.01).alias("approx_unique_events")))


def approx_distinct_keys_by_source(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per producing source."""
    raw = raw_events(spark, root).select(_source().alias("source"), _key().alias("k")).where(F.col("k").isNotNull())
    return raw.groupBy("source").agg(sketches.approx_distinct("k", 0.01).alias("approx_distinct_keys"))


def approx_value_quantiles_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of payload.value per source (rank error <= 1%)."""
    v = F.col("payload").getField("value")
    raw = raw_events(spark, root).select(_source().alias("source"), v.alias("v")).where(F.col("v").isNotNull())
    q = raw.groupBy("source").agg(F.count(F.lit(1)).alias("value_rows"),
                                  sketches.approx_quantiles("v", [0.5, 0.9, 0.99], 0.01).alias("q"))
    return q.select("source", "value_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_hitter_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 0.1% of keyed deliveries, counted with bounded memory."""
    raw = raw_events(spark, root).select(_key().alias("event_key")).where(F.col("event_key").isNotNull())
    return sketches.heavy_hitters(raw, "event_key", min_share=0.001, max_error_share=0.0005)
