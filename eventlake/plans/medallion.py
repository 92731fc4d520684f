"""The three-layer refresh: landed files -> raw -> clean -> daily counts.

:class:`Medallion` keeps its tables and progress under one table root:

* ``bronze/`` raw rows, append-only, evolving schema, rescued misfits, lineage;
* ``quarantine/`` rows that broke a rule with the action ``fail``;
* ``silver/`` one row per event key, first delivery wins;
* ``gold/`` daily counts, rebuilt from all of silver on each refresh;
* ``_files/`` the files each refresh read (a path is read once);
* ``_schema/`` field paths with the run that introduced them (the widened
  schema after every run can be rebuilt from it);
* ``_metrics/`` per-run counts: rows, quality rule passes, broken rules,
  rows set aside, new keys;
* ``_commits/`` the manifest that makes each refresh visible atomically.

A refresh takes every pending scheduled run at once, or a growing number of them
if broken rules are to stop it.  Files are assigned to
the first pending run that starts after they landed, new keys get the start
of the first run that delivered them, so catching up on many runs in one
pass leaves exactly the tables that refreshing run by run would.  State is
read back from storage on start, so a new process resumes where the last
commit left off, and a refresh with no new files changes nothing.

Rules with the action ``fail`` are tested on all new rows before anything is
committed.  The first run with a row that breaks one stops the refresh with
the names of all rules it breaks; runs before it are kept.  With ``on_fail``
set to ``set_aside`` the refresh goes on without those rows: what breaks a
rule of the raw layer enters no table, what breaks only one of the clean
layer enters the raw table alone.  A row without a key always breaks
``event_id_not_null``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import RESCUE_COL
from eventlake.functions.keys import resolve_key
from eventlake.functions.timeutil import utc_date
from eventlake.operators import schema as schema_ops
from eventlake.operators.dedup import first_per_key
from eventlake.operators.quality import Rule, load_rules, rule_flags
from eventlake.operators.rollup import daily_counts
from eventlake.plans.bronze import LANDING_SCHEMA, bronze_from_lines, raw_schema
from eventlake.session import new_work_dir
from eventlake.sources import landing as L
from eventlake.sources.storage import CommitLog, path_exists, read_folders, write_folder
from eventlake.sources.tables import read_table

SILVER_SCHEMA = "event_id string, payload {payload}, source_file string, processed_at timestamp"
GOLD_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()),
                            T.StructField("event_count", T.LongType()),
                            T.StructField("unique_events", T.LongType())])
_SUMMARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("first_run", T.LongType()),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("first_seen", T.StructType([T.StructField("run_id", T.LongType()),
                                              T.StructField("landed_at", T.TimestampType()),
                                              T.StructField("file_id", T.LongType()),
                                              T.StructField("line_number", T.IntegerType())])),
    T.StructField("lines_in_first_run", T.LongType())])
_ORDER = ["landed_at", "file_id", "line_number"]


# Which tables a row enters: all, only the raw one, or none.
_ENTERS_ALL, _ENTERS_RAW, _ENTERS_NONE = range(3)
KEY_RULE = Rule("event_id_not_null", "silver", "event_id IS NOT NULL", "fail")


@dataclass
class RefreshResult:
    """The number of the commit, if there was one, and how many runs it caught up on."""

    batch_id: int | None
    runs: int = 0


class BrokenRulesError(RuntimeError):
    """New rows break rules with the action ``fail``; ``names`` lists them."""

    def __init__(self, run_id: int, names: list[str]):
        super().__init__(f"run {run_id} has rows that break the quality rules {', '.join(names)}")
        self.run_id, self.names = run_id, names


class Medallion:
    """Incremental raw/clean/daily pipeline over a landing zone."""

    def __init__(self, spark: SparkSession, table_root: str, landing: L.Landing,
                 hints: dict[str, T.DataType] | None = None, rules: list[Rule] | None = None,
                 frozen_schema: bool = False, on_fail: str = "set_aside", landing_root: str = L.EVENTS_ROOT):
        self.spark = spark
        self.root = table_root.rstrip("/")
        self.landing = landing
        self.hints = dict(hints or {})
        self.rules = [r for r in (rules or []) if r.layer == "bronze"]
        self.fail_rules = [r for r in (rules or []) if r.action == "fail" and r.name != KEY_RULE.name] + [KEY_RULE]
        self.frozen = frozen_schema
        self.on_fail = on_fail
        self.landing_root = landing_root
        self.log = CommitLog(spark, self.root)

    # -- state ---------------------------------------------------------------------

    def state(self) -> dict:
        return self.log.latest() or {"batch_id": 0, "last_run_id": None, "bronze": [], "silver": [],
                                     "quarantine": [], "gold": None, "files": [], "schema": [], "metrics": []}

    def table(self, name: str) -> DataFrame:
        """Current committed rows of ``bronze``, ``quarantine``, ``silver``, ``gold`` or a log table."""
        st = self.state()
        if name == "gold":
            return self.spark.read.parquet(st["gold"]) if st["gold"] else \
                self.spark.createDataFrame([], GOLD_SCHEMA)
        if name in ("bronze", "quarantine") and st[name]:
            # Read by name into the current schema: column order as the table
            # grew, and columns added later read null on older rows.
            summary = read_folders(self.spark, st["schema"], _SUMMARY_SCHEMA)
            schema = self._schema_for(schema_ops.summary_rows(summary) if summary is not None else [])
            full = T.StructType(schema.fields + [T.StructField(RESCUE_COL, T.StringType()),
                                                 T.StructField("source_file", T.StringType()),
                                                 T.StructField("ingested_at", T.TimestampType()),
                                                 T.StructField("run_id", T.LongType())])
            full = full.add("broken_rules", T.ArrayType(T.StringType())) if name == "quarantine" else full
            return read_folders(self.spark, st[name], full)
        df = read_folders(self.spark, st[name])
        if df is None:
            return self.spark.createDataFrame([], self._empty_schema(name))
        return df

    def _payload_type(self, schema: T.StructType) -> T.DataType:
        return schema["payload"].dataType if "payload" in schema.fieldNames() else LANDING_SCHEMA["payload"].dataType

    def _empty_schema(self, name: str) -> T.StructType:
        base = self._schema_for([])
        if name in ("bronze", "quarantine"):
            return T.StructType(base.fields + [T.StructField(RESCUE_COL, T.StringType()),
                                               T.StructField("source_file", T.StringType()),
                                               T.StructField("ingested_at", T.TimestampType())])
        if name == "silver":
            return T.StructType.fromDDL(SILVER_SCHEMA.format(payload=self._payload_type(base).simpleString()))
        if name == "schema":
            return _SUMMARY_SCHEMA
        return T.StructType([])

    def _schema_for(self, summary_rows: list) -> T.StructType:
        if self.frozen:
            return LANDING_SCHEMA
        return raw_schema(summary_rows, self.hints)

    # -- refresh -------------------------------------------------------------------

    def refresh(self, runs: DataFrame) -> RefreshResult:
        """Process every run of ``runs`` later than the last committed one.

        If a broken rule is to stop it, it takes 1, 2, 4, ... runs at a time, so a stop
        wastes little work on the rows of later runs.
        """
        if self.on_fail != "stop":
            return self._refresh(runs)
        last = self.state()["last_run_id"]
        pending = runs if last is None else runs.where(F.col("run_id") > F.lit(last))
        ids, done, taken = sorted(r.run_id for r in pending.select("run_id").collect()), 0, 1
        result = RefreshResult(None) if ids else self._refresh(runs)
        while done < len(ids):
            part = self._refresh(runs.where(F.col("run_id") <= ids[min(done + taken, len(ids)) - 1]))
            result = RefreshResult(part.batch_id, result.runs + part.runs)
            done, taken = done + taken, 2 * taken
        return result

    def _refresh(self, runs: DataFrame) -> RefreshResult:
        st = self.state()
        pending = runs.select("run_id", "started_at")
        if st["last_run_id"] is not None:
            pending = pending.where(F.col("run_id") > F.lit(st["last_run_id"]))
        last = pending.agg(F.max("run_id").alias("m"), F.count(F.lit(1)).alias("n")).first()
        if not last.n and st["batch_id"] > 0:
            return RefreshResult(batch_id=None)
        batch = st["batch_id"] + 1
        tag = f"batch={batch:08d}-{uuid.uuid4().hex[:8]}"  # of its own, should two refreshes run at once

        # Files: not read before (by path), first version, first pending run after landing.
        cands = self.landing.root_files(self.landing_root)
        read_before = read_folders(self.spark, st["files"])
        if read_before is not None:
            cands = cands.join(read_before.select("file_path"), "file_path", "left_anti")
        plan = L.assign_runs(L.first_versions(cands), pending).where(F.col("run_id").isNotNull())
        plan_path = write_folder(plan.select("file_path", "file_id", "landed_at", "run_id", "started_at"),
                                 f"{self.root}/_files/{tag}")
        plan = self.spark.read.parquet(plan_path)
        lines = L.plan_lines(plan, self.landing.lines)

        # Schema: stored first-run summary plus paths first seen now.
        old = read_folders(self.spark, st["schema"], _SUMMARY_SCHEMA)
        new = schema_ops.first_run_summary(lines, "run_id", _ORDER)
        if old is not None:
            new = new.join(old.where(schema_ops.has_type(F.col("kinds"))).select("path"), "path", "left_anti")
        schema_path = write_folder(new.select(*_SUMMARY_SCHEMA.fieldNames()), f"{self.root}/_schema/{tag}", 1)
        summary = read_folders(self.spark, st["schema"] + [schema_path], _SUMMARY_SCHEMA)
        schema = self._schema_for(schema_ops.summary_rows(summary))

        # Typed rows of this refresh's lines, written in one pass to the folders of the tables that they may enter.
        rows = self._with_broken_rules(bronze_from_lines(lines, schema, keep_lineage=True).drop("line", "file_id", "line_number"))
        of_raw = [r.name for r in self.fail_rules if r.layer == "bronze"]
        enters = (F.when(F.size("broken_rules") == 0, _ENTERS_ALL)
                  .when(F.arrays_overlap("broken_rules", F.array(*map(F.lit, of_raw)).cast("array<string>")), _ENTERS_NONE)
                  .otherwise(_ENTERS_RAW))
        folder = f"{self.root}/bronze/{tag}"
        rows.withColumn("enters", enters).write.partitionBy("enters").parquet(folder)
        paths = {i: f"{folder}/enters={i}" for i in range(3) if path_exists(self.spark, f"{folder}/enters={i}")}
        written = self.spark.read.schema(
            T.StructType([*rows.schema.fields, T.StructField("enters", T.IntegerType())])).parquet(folder)
        set_aside = written.where(F.col("enters") != _ENTERS_ALL)
        if self.on_fail == "stop":
            bad = set_aside.groupBy("run_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_rules")))).alias(
                "names")).orderBy("run_id").first()
            if bad:
                # The runs before it are good: they are kept, as if each run had been refreshed by itself.
                before = pending.where(F.col("run_id") < bad.run_id)
                if not before.isEmpty():
                    self._refresh(before)
                raise BrokenRulesError(bad.run_id, bad.names)

        # Silver: keys not stored yet; processed_at is the first run that delivered them.
        keyed = written.where(F.col("enters") == _ENTERS_ALL).select(
            resolve_key("event_id", "id").alias("event_id"), "payload", "source_file", "ingested_at", "run_id")
        firsts = first_per_key(keyed, "event_id", ["ingested_at"], ["payload", "source_file", "run_id"])
        stored = read_folders(self.spark, st["silver"])
        if stored is not None:
            # The stored keys are probed with this refresh's keys (the small,
            # broadcastable side) instead of shuffling every stored key each
            # refresh; only the few matches meet the new keys again.
            known = stored.select("event_id").join(firsts.select("event_id"), "event_id", "left_semi")
            firsts = firsts.join(known, "event_id", "left_anti")
        silver_path = write_folder(
            firsts.select("event_id", "payload", "source_file", F.col("ingested_at").alias("processed_at")),
            f"{self.root}/silver/{tag}")

        # Per-run metrics: rows, rule passes, keyless rows, broken rules, new keys.
        new_keys = self.spark.read.parquet(silver_path).groupBy(F.col("processed_at").alias("started_at")).agg(
            F.count(F.lit(1)).alias("new_keys"))
        in_raw = F.col("enters") != _ENTERS_NONE
        aggs = [F.count_if(in_raw).alias("bronze_rows"),
                F.count_if(F.col("event_id").isNull() & F.col("id").isNull()).alias("keyless_rows"),
                F.count_if(F.size("broken_rules") > 0).alias("set_aside_rows"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_rules")))).alias("broken_rules")]
        aggs += [F.count_if(in_raw & r.ok()).alias(f"passed__{r.name}") for r in self.rules]
        per_run = written.groupBy("run_id").agg(*aggs)
        metrics = (pending.join(per_run, "run_id", "left").join(new_keys, "started_at", "left").drop("started_at")
                   .na.fill(0).withColumn("broken_rules", F.coalesce("broken_rules", F.array().cast("array<string>"))))
        metrics_path = write_folder(metrics, f"{self.root}/_metrics/{tag}", 1)

        # Gold: rebuilt from all of silver, into a new folder.
        silver_all = read_folders(self.spark, st["silver"] + [silver_path])
        gold_path = write_folder(daily_counts(silver_all, utc_date("processed_at")),
                                 f"{self.root}/gold/{tag}")

        manifest = {"bronze": st["bronze"] + [p for i, p in paths.items() if i != _ENTERS_NONE],
                    "quarantine": st["quarantine"] + [p for i, p in paths.items() if i != _ENTERS_ALL], "silver": st["silver"] + [silver_path],
                    "gold": gold_path, "files": st["files"] + [plan_path],
                    "schema": st["schema"] + [schema_path], "metrics": st["metrics"] + [metrics_path]}
        self.log.commit(batch, int(last.m) if last.m is not None else (st["last_run_id"] or 0), manifest)
        return RefreshResult(batch_id=batch, runs=int(last.n))

    def _with_broken_rules(self, rows: DataFrame) -> DataFrame:
        """Add ``broken_rules``: the fail rules that a row breaks, in the raw table or as the clean table would hold it."""
        flagged = rule_flags(rows.withColumn("processed_at", F.col("ingested_at")), self.fail_rules)
        names = [F.when(~F.col(f"_ok_{i}"), F.lit(r.name)) for i, r in enumerate(self.fail_rules)]
        return flagged.select(*rows.columns, F.array_compact(F.array(*names)).alias("broken_rules"))

    # -- maintenance ---------------------------------------------------------------

    def compact(self, table: str = "bronze") -> None:
        """Rewrite a table's many batch folders into one, with files of the usual size.

        Rows are unchanged; the new folder replaces the old list in a new
        commit, so readers see either the old or the new files.  The file,
        schema and commit logs are untouched, so incremental reading goes on.
        The daily table is one folder anyway and stays as it is.
        """
        st = self.state()
        if table == "gold" or len(st[table]) <= 1:
            return
        batch = st["batch_id"] + 1
        path = write_folder(self.table(table).hint("rebalance"), f"{self.root}/{table}/compact={batch:08d}")
        manifest = {k: v for k, v in st.items() if k not in ("batch_id", "last_run_id")}
        self.log.commit(batch, st["last_run_id"], manifest | {table: [path]})


def refresh_stopped_by_fail_rules(spark: SparkSession, root: str, also: tuple[str, ...] = ("not_from_future",)) -> DataFrame:
    """Per run: the fail rules that its rows break, the rows set aside, and those added to the raw and clean tables.

    The refresh first stops at a run with such rows, with all tables as the run before
    left them, and is then repeated with the rows set aside.  ``also`` names enabled
    rules that count as fail rules whatever their action.
    """
    rules = [replace(r, action="fail") if r.name in also else r for r in load_rules(read_table(spark, root, "quality_rules"))]
    runs = read_table(spark, root, "refresh_runs")
    pipeline = Medallion(spark, new_work_dir(spark, "fail-rules"), L.Landing.from_tables(spark, root),
                         schema_ops.hints_from(read_table(spark, root, "field_hints")), rules, on_fail="stop")
    try:
        pipeline.refresh(runs)
    except BrokenRulesError:
        pipeline.on_fail = "set_aside"
        pipeline.refresh(runs)
    return pipeline.table("metrics").select("run_id", "broken_rules", "set_aside_rows", F.col("bronze_rows").alias("raw_rows"),
                                            F.col("new_keys").alias("clean_rows"))
