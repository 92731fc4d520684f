"""The landing zone: files that appear in a folder, and their lines.

A landing zone is described by two DataFrames:

* ``files``: one row per file that appeared - ``file_id, file_path,
  landing_root, line_ending, file_size, modified_at, landed_at``;
* ``lines``: one row per physical line - ``file_id, line_number, line``.

They can come from a catalogue of landed files (as in the input tables) or
be built from a real folder with :func:`from_folder`.  Discovery follows
incremental-ingest rules: a file is read by the first refresh that starts
after it landed, a path is read once (later rewrites of the same path are
ignored), and a file's modification time plays no part, so files that land
with an old timestamp are still read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.json_conform import is_blank
from eventlake.sources.tables import read_table

EVENTS_ROOT = "events"
OBJECTS_ROOT = "objects"
_BUCKET_MICROS = 3_600_000_000  # one-hour buckets for the run lookup


@dataclass
class Landing:
    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Landing":
        """Landing catalogue tables ``landing_files`` and ``landing_lines`` under ``root``."""
        return cls(read_table(spark, root, "landing_files"), read_table(spark, root, "landing_lines"))

    def root_files(self, landing_root: str = EVENTS_ROOT) -> DataFrame:
        return self.files.where(F.col("landing_root") == landing_root)


def from_folder(spark: SparkSession, folder: str, landing_root: str = EVENTS_ROOT) -> Landing:
    """Describe a real folder tree of text files as a landing zone.

    Every file under ``folder`` (subfolders included) becomes one ``files``
    row, its modification time standing in for the landing time, and its
    text is split into numbered lines.  Each file is read whole by one task,
    which suits event files of up to a few hundred megabytes.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
           .select("value", F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_size").alias("file_size"),
                   F.col("_metadata.file_modification_time").alias("modified_at")))
    raw = raw.withColumn("file_id", F.xxhash64("file_path", "modified_at"))
    crlf = F.col("value").contains("\r\n")
    files = raw.select("file_id", "file_path", F.lit(landing_root).alias("landing_root"),
                       F.when(crlf, "crlf").otherwise("lf").alias("line_ending"), "file_size",
                       "modified_at", F.col("modified_at").alias("landed_at"))
    body = F.regexp_replace(F.col("value"), r"(\r?\n)$", "")
    lines = (raw.select("file_id", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
             .select("file_id", (F.col("pos") + 1).cast("int").alias("line_number"), "line"))
    return Landing(files, lines)


def first_versions(files: DataFrame) -> DataFrame:
    """The earliest-landed file of each path (ties: smaller file_id)."""
    cols = [c for c in files.columns if c not in ("file_path",)]
    order = ["landed_at", "file_id"] + [c for c in cols if c not in ("landed_at", "file_id")]
    return (files.groupBy("file_path").agg(F.min(F.struct(*order)).alias("f"))
            .select("file_path", *[F.col("f").getField(c).alias(c) for c in order]))


def _bucket(c):
    return F.floor(F.unix_micros(c) / F.lit(_BUCKET_MICROS))


def run_intervals(runs: DataFrame) -> DataFrame:
    """Each run with the interval of landing times it picks up: [previous start, start).

    The runs table is a refresh schedule (a few rows per day), so the window
    over all of it stays small whatever the data volume.
    """
    w = Window.orderBy("started_at", "run_id")
    return runs.select("run_id", "started_at", F.lag("started_at").over(w).alias("prev_started_at"))


def assign_runs(files: DataFrame, runs: DataFrame, ts_col: str = "landed_at") -> DataFrame:
    """Attach to each file the first run whose start is later than ``ts_col``.

    An interval lookup written as an equi-join: each run's interval is
    expanded into the hour buckets it spans (schedule-sized), the file joins
    on its hour bucket and keeps the interval that holds it.  Files before
    the first run fall into the first run's bucket; files after the last run
    get no run (null ``run_id``).
    """
    iv = run_intervals(runs)
    first_bucket = iv.agg(F.min(_bucket(F.col("started_at")))).scalar()
    expanded = iv.select(F.col("run_id").alias("_r_run_id"), F.col("started_at").alias("_r_started_at"),
                         F.col("prev_started_at").alias("_r_prev"),
                         F.explode(F.sequence(F.coalesce(_bucket(F.col("prev_started_at")),
                                                         _bucket(F.col("started_at"))),
                                              _bucket(F.col("started_at")))).alias("_r_b"))
    f = files.withColumn("_b", F.greatest(_bucket(F.col(ts_col)), first_bucket))
    cond = ((F.col("_b") == F.col("_r_b")) & (F.col(ts_col) < F.col("_r_started_at"))
            & (F.col("_r_prev").isNull() | (F.col(ts_col) >= F.col("_r_prev"))))
    return (f.join(expanded, cond, "left")
            .select(*files.columns, F.col("_r_run_id").alias("run_id"), F.col("_r_started_at").alias("started_at")))


def read_plan(landing: Landing, runs: DataFrame, landing_root: str = EVENTS_ROOT) -> DataFrame:
    """Files the incremental reader picks up, each with the run that reads it."""
    planned = assign_runs(first_versions(landing.root_files(landing_root)), runs)
    return planned.where(F.col("run_id").isNotNull())


def plan_lines(plan: DataFrame, lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Lines of planned files with lineage: ``source_file``, ``run_id``, ``ingested_at``."""
    p = plan.select("file_id", F.col("file_path").alias("source_file"), "landed_at", "run_id",
                    F.col("started_at").alias("ingested_at"))
    out = lines.select("file_id", "line_number", "line").join(p, "file_id")
    return out if keep_blank else out.where(~is_blank(F.col("line")))


def file_texts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Whole text of each file: its lines in order, joined by its line ending.

    Meant for roots of small one-object files; a file's lines are gathered by
    one task, which is bounded by the size of that one file.
    """
    own = lines.join(files.select("file_id").distinct(), "file_id", "left_semi")
    per_file = own.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("ls"))
    texts = F.transform(F.coalesce("ls", F.array()), lambda x: x["line"])
    text = (F.when(F.col("line_ending") == "crlf", F.concat(F.array_join(texts, "\r\n"), F.lit("\r\n")))
            .otherwise(F.concat(F.array_join(texts, "\n"), F.lit("\n"))))
    return files.join(per_file, "file_id", "left").select(*files.columns, text.alias("text"))


def lines_with_endings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines as the bytes that stand in their files: each followed by its file's line ending."""
    ending = F.when(F.col("line_ending") == "crlf", "\r\n").otherwise("\n")
    return lines.join(files.select("file_id", "line_ending"), "file_id").select(
        "file_id", "line_number", F.concat("line", ending).alias("line"))


def line_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """A content fingerprint per file, computed without gathering its lines.

    Two sums of per-line hashes salted with the line number, plus the line
    count: files with equal lines have equal fingerprints; the reverse is
    confirmed line by line by the caller.
    """
    h = lines.select("file_id", F.xxhash64("line_number", "line").alias("h1"),
                     F.hash("line", "line_number").cast("bigint").alias("h2"))
    agg = h.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                   F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
                                   F.sum("h2").alias("s2"))
    return (files.select("file_id").join(agg, "file_id", "left")
            .select("file_id", F.sha2(F.concat_ws("|", *[F.coalesce(c, F.lit(0)) for c in ("n_lines", "s1", "s2")]),
                                      256).alias("fingerprint")))
