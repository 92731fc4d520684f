"""The raw (bronze) layer and the ingest reports built on the landing zone.

Functions named like the jobs take ``(spark, data_root)`` and read the
landing catalogue (``landing_files``, ``landing_lines``), the refresh
schedule (``refresh_runs``) and, where needed, ``field_hints`` and
``quality_rules`` from ``data_root``.  The building blocks below them take
DataFrames and are what the incremental pipeline in
:mod:`eventlake.plans.medallion` reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import RESCUE_COL, conform_json, is_blank, parse_record, rescued_paths
from eventlake.operators import schema as schema_ops
from eventlake.session import stored
from eventlake.sources import landing as L
from eventlake.sources.tables import read_table

# The original landing fields: the schema the raw layer starts from, and the
# frozen schema when evolution is switched off.
LANDING_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("x", T.LongType()),
    ])),
])

# Columns that the library adds to landed lines and raw rows.  Landed fields of these names stay rescued.
ADDED_COLUMNS = {RESCUE_COL, "_metadata", "source_file", "ingested_at", "run_id", "file_id", "line_number", "line",
                 "landed_at"}

_LINE_ORDER = ["landed_at", "file_id", "line_number"]


# --- building blocks ---------------------------------------------------------

def evolved_schema(lines: DataFrame, hints: dict[str, T.DataType]) -> T.StructType:
    """The schema run-by-run evolution reaches over ``lines`` (with ``run_id``).

    Each field is typed by the run that first holds it; later runs never
    change a type; hinted fields take their hint.  One distributed pass.
    """
    summary = schema_ops.first_run_summary(lines, "run_id", _LINE_ORDER)
    return raw_schema(schema_ops.summary_rows(summary), hints)


def raw_schema(summary: list[tuple], hints: dict[str, T.DataType]) -> T.StructType:
    """Data columns of the raw table, given the fields seen so far and the hints.

    The original landing fields are always there, with their types unless hinted otherwise.
    """
    known = {path: T._parse_datatype_string(dtype) for path, dtype in schema_ops.leaf_paths(LANDING_SCHEMA)}
    found = landing_fields_first(schema_ops.resolve_schema(summary, known | hints), LANDING_SCHEMA, hints)
    return T.StructType([f for f in found.fields if f.name.lower() not in ADDED_COLUMNS])


def landing_fields_first(schema: T.StructType, base: T.StructType, hints: dict[str, T.DataType]) -> T.StructType:
    """Order fields as the table grew: original landing fields, then hinted, then inferred.

    Within each group fields keep their order of first appearance.
    """
    base_names = [f.name for f in base.fields]
    hinted_top = {p.split(".")[0] for p in hints}

    def rank(f: T.StructField) -> tuple:
        if f.name in base_names:
            return (0, base_names.index(f.name))
        return (1, 0) if f.name in hinted_top else (2, 0)

    fields = []
    for f in sorted(schema.fields, key=rank):
        b = base[f.name] if f.name in base_names else None
        if b is not None and isinstance(b.dataType, T.StructType) and isinstance(f.dataType, T.StructType):
            sub_hints = {p.split(".", 1)[1]: t for p, t in hints.items() if p.startswith(f.name + ".")}
            f = T.StructField(f.name, landing_fields_first(f.dataType, b.dataType, sub_hints), True)
        fields.append(f)
    return T.StructType(fields)


def bronze_from_lines(lines: DataFrame, schema: T.StructType, keep_lineage: bool = False) -> DataFrame:
    """Typed raw rows of non-blank planned lines: data columns, rescue, lineage, load time."""
    parsed = conform_json(lines, schema)
    extra = ["file_id", "line_number", "line", "run_id"] if keep_lineage else []
    return parsed.select(*schema.fieldNames(), RESCUE_COL, "source_file", "ingested_at", *extra)


def bronze_rows(spark: SparkSession, root: str, frozen: bool = False, keep_lineage: bool = False) -> DataFrame:
    """Raw layer rows over all refresh runs, with evolving (or frozen) schema."""
    landing = L.Landing.from_tables(spark, root)
    runs = read_table(spark, root, "refresh_runs")
    # Stored, the files are known to be few beside the lines, so Spark needn't move the text to join them.
    lines = L.plan_lines(stored(L.read_plan(landing, runs), "planned-files"), landing.lines)
    if frozen:
        schema = LANDING_SCHEMA
    else:
        schema = evolved_schema(lines, schema_ops.hints_from(read_table(spark, root, "field_hints")))
    return bronze_from_lines(lines, schema, keep_lineage)


# --- jobs and reports ----------------------------------------------------------

def bronze_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw table over all runs: evolving schema, rescued misfits, lineage, load time."""
    return bronze_rows(spark, root)


def bronze_events_frozen_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw table with the schema frozen to the original landing fields."""
    return bronze_rows(spark, root, frozen=True)


def ingest_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of each events path's first version, with an explicit schema."""
    landing = L.Landing.from_tables(spark, root)
    files = L.first_versions(landing.root_files(L.EVENTS_ROOT)).select("file_id", "file_path")
    lines = (landing.lines.join(files, "file_id").where(~is_blank(F.col("line")))
             .withColumnRenamed("file_path", "source_file"))
    return conform_json(lines, LANDING_SCHEMA).select(*LANDING_SCHEMA.fieldNames(), "source_file")


def ingest_multiline_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per file of the objects root: the single pretty-printed object it holds."""
    landing = L.Landing.from_tables(spark, root)
    texts = L.file_texts(landing.root_files(L.OBJECTS_ROOT), landing.lines)
    return conform_json(texts, LANDING_SCHEMA, line_col="text").select(
        *LANDING_SCHEMA.fieldNames(), F.col("file_path").alias("source_file"))


def ingest_all_roots(spark: SparkSession, root: str) -> DataFrame:
    """Both roots in one raw read, each with its own record framing."""
    a = ingest_json_lines(spark, root).withColumn("landing_root", F.lit(L.EVENTS_ROOT))
    b = ingest_multiline_objects(spark, root).withColumn("landing_root", F.lit(L.OBJECTS_ROOT))
    return a.unionByName(b)


def _events_object_lines(spark: SparkSession, root: str) -> DataFrame:
    landing = L.Landing.from_tables(spark, root)
    files = landing.root_files(L.EVENTS_ROOT).select("file_id")
    return landing.lines.join(files, "file_id").select("line")


def infer_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """Leaf field paths and inferred types over all landed JSON Lines, no hints."""
    schema = schema_ops.infer_schema(_events_object_lines(spark, root), report=True)
    return spark.createDataFrame(schema_ops.leaf_paths(schema), "field_path string, spark_type string")


def infer_schema_with_hints(spark: SparkSession, root: str) -> DataFrame:
    """Landing schema with declared types from the hints table, the rest inferred."""
    hints = schema_ops.hints_from(read_table(spark, root, "field_hints"))
    schema = schema_ops.infer_schema(_events_object_lines(spark, root), hints=hints, report=True)
    return spark.createDataFrame(schema_ops.leaf_paths(schema), "field_path string, spark_type string")


def rescue_misfit_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per landed line, the paths that do not fit the frozen landing schema."""
    landing = L.Landing.from_tables(spark, root)
    files = landing.root_files(L.EVENTS_ROOT).select("file_id")
    lines = landing.lines.join(files, "file_id").where(~is_blank(F.col("line")))
    parsed = conform_json(lines, LANDING_SCHEMA)
    return (parsed.where(F.col(RESCUE_COL).isNotNull())
            .select("file_id", "line_number", rescued_paths(F.col(RESCUE_COL)).alias("rescued_paths")))


def rescue_summary_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Which fields most often fail to fit the raw table's schema."""
    b = bronze_rows(spark, root).where(F.col(RESCUE_COL).isNotNull())
    e = b.select(F.explode(F.json_object_keys(RESCUE_COL)).alias("rescued_path"), "source_file", "ingested_at")
    return e.groupBy("rescued_path").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("source_file").alias("files"),
                                         F.min("ingested_at").alias("first_ingested_at"))


def schema_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """When each field path first appears in landed data (run and lines in that run)."""
    landing = L.Landing.from_tables(spark, root)
    lines = L.plan_lines(L.read_plan(landing, read_table(spark, root, "refresh_runs")), landing.lines)
    s = schema_ops.first_run_summary(lines, "run_id", _LINE_ORDER)
    return (s.where(~F.col("path").contains("[]"))
            .select(F.col("path").alias("field_path"), F.col("first_run").alias("first_run_id"),
                    F.col("lines_in_first_run")))


def ingest_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per read file: reading run, file metadata, blank, unparseable and rescued lines."""
    landing = L.Landing.from_tables(spark, root)
    plan = L.read_plan(landing, read_table(spark, root, "refresh_runs"))
    hints = schema_ops.hints_from(read_table(spark, root, "field_hints"))
    all_lines = L.plan_lines(plan, landing.lines, keep_blank=True)
    schema = evolved_schema(all_lines.where(~is_blank(F.col("line"))), hints)
    parsed = conform_json(all_lines, schema)
    blank = is_blank(F.col("line"))
    obj = F.try_variant_get(parse_record(F.col("line")), "$", "map<string,variant>").isNotNull()
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & ~obj).alias("unparseable_rows"),
        F.count_if(~blank & F.col(RESCUE_COL).isNotNull()).alias("rescued_rows"))
    return (plan.join(per_file, "file_id", "left")
            .select("file_path", "file_id", "run_id", "file_size", "modified_at",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("lines", "blank_lines", "unparseable_rows", "rescued_rows")]))


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    """Files whose bytes equal those of an earlier-landed file under another name.

    Files are grouped by a content fingerprint (no file is gathered whole);
    each file is paired only with its group's earliest file, and the pair is
    confirmed line by line, so no group is expanded into all its pairs.  Only
    lines of such pairs are compared.
    """
    landing = L.Landing.from_tables(spark, root)
    files = landing.files.select("file_id", "file_path", "landed_at", "line_ending")
    lines = L.lines_with_endings(files, landing.lines)
    f = files.join(L.line_fingerprints(files, lines), "file_id")
    first = f.groupBy("fingerprint").agg(F.min(F.struct("landed_at", "file_id")).alias("o"),
                                         F.count(F.lit(1)).alias("n"))
    cand = (f.join(first.where(F.col("n") > 1), "fingerprint")
            .where(F.col("file_id") != F.col("o.file_id"))
            .select("file_id", "file_path", F.col("o.file_id").alias("original_file_id")))
    pairs = cand.select("file_id", "original_file_id")
    originals = pairs.select(F.col("original_file_id").alias("file_id")).distinct()
    theirs = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_number", F.col("line").alias("original_line"))
    differ = (lines.join(pairs, "file_id").join(theirs, ["original_file_id", "line_number"], "left")
              .where(~F.col("line").eqNullSafe(F.col("original_line"))).select("file_id").distinct())
    return cand.join(differ, "file_id", "left_anti")


def overwritten_files_ignored(spark: SparkSession, root: str) -> DataFrame:
    """Paths that landed more than once, the version read and the ignored ones."""
    landing = L.Landing.from_tables(spark, root)
    nb = (landing.lines.where(~is_blank(F.col("line"))).groupBy("file_id")
          .agg(F.count(F.lit(1)).alias("nb")))
    f = landing.files.select("file_id", "file_path", "landed_at").join(nb, "file_id", "left")
    g = f.groupBy("file_path").agg(F.count(F.lit(1)).alias("versions"),
                                   F.min(F.struct("landed_at", "file_id")).alias("first"),
                                   F.collect_list(F.struct("file_id", F.coalesce("nb", F.lit(0)).alias("nb"))).alias("all"))
    g = g.where(F.col("versions") >= 2)
    ignored = F.filter("all", lambda x: x["file_id"] != F.col("first.file_id"))
    return g.select("file_path", "versions", F.col("first.file_id").alias("read_file_id"),
                    F.array_sort(F.transform(ignored, lambda x: x["file_id"])).alias("ignored_file_ids"),
                    F.aggregate(ignored, F.lit(0).cast("bigint"), lambda acc, x: acc + x["nb"]).alias("ignored_lines"))


def stale_mtime_files(spark: SparkSession, root: str, max_age_days: float = 7.0) -> DataFrame:
    """Events files whose modification time is far older than their arrival."""
    f = L.Landing.from_tables(spark, root).root_files(L.EVENTS_ROOT)
    age = (F.unix_micros("landed_at") - F.unix_micros("modified_at")).cast("double") / F.lit(86_400_000_000.0)
    return (f.select("file_id", "file_path", "modified_at", "landed_at", age.alias("age_days"))
            .where(F.col("age_days") > max_age_days))


def refresh_freshness_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh run: files read and how long they waited after landing."""
    landing = L.Landing.from_tables(spark, root)
    runs = read_table(spark, root, "refresh_runs")
    plan = L.read_plan(landing, runs)
    wait = (F.unix_micros("started_at") - F.unix_micros("landed_at")).cast("double") / F.lit(1_000_000.0)
    per_run = plan.groupBy("run_id").agg(F.count(F.lit(1)).alias("files_read"),
                                         F.max(wait).alias("max_wait_seconds"),
                                         F.avg(wait).alias("mean_wait_seconds"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("files_read", F.lit(0)).cast("bigint").alias("files_read"),
                    "max_wait_seconds", "mean_wait_seconds"))


def bronze_valid_json_metrics(spark: SparkSession, root: str, rule_name: str = "valid_json") -> DataFrame:
    """Per refresh run: raw rows appended, and how many pass and fail the valid_json rule."""
    rules = read_table(spark, root, "quality_rules").where(F.col("rule_name") == rule_name)
    predicate = rules.select("predicate").first()
    ok = F.coalesce(F.expr(predicate.predicate), F.lit(False)) if predicate else F.lit(True)
    b = bronze_rows(spark, root, keep_lineage=True)
    per_run = b.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("passed"))
    runs = read_table(spark, root, "refresh_runs").select("run_id")
    counts = (runs.join(per_run, "run_id", "left")
              .select("run_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"))
              .withColumn("failed", F.col("rows") - F.col("passed")))
    return stored(counts, "valid-json-counts")
