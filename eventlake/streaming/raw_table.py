"""A raw table that a stream fills from a folder of landing files.

Each refresh reads the files that no earlier one has read, as one batch of a stream
that stops when it is done.  Its checkpoint remembers the files, by path: a file that is
written anew under the same path isn't read again, and neither its age nor its name
matters.  (Spark skips names that start with ``_`` or ``.``.)

The table keeps every line that isn't blank as a row, typed by the fields seen so far.
When a line holds a field that is new, the batch is typed again with a wider schema.
Types come only from lines with new fields, and a field never changes its type, so old
rows stay as they are and read null in columns that came later.

All of it lies in one folder: ``rows``, ``fields`` (which batch brought which) and
``counts``, with a part for each batch.  A batch that was stopped is repeated and
replaces its own parts, so a stop at any time changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import RESCUE_COL, Conform, is_blank
from eventlake.operators.quality import Rule
from eventlake.operators.schema import path_kinds
from eventlake.plans.bronze import LANDING_SCHEMA, raw_schema
from eventlake.sources.storage import path_exists, write_text
from eventlake.streaming.jobs import start_batches, write_batch

FILE_DETAILS = "struct<file_path:string,file_size:bigint,file_modification_time:timestamp>"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FIELDS = "batch_id long, path string, kinds array<string>, first_seen array<string>"


def recorded_path(spark: SparkSession, folder: str, recorded_as: str | None = None) -> Column:
    """The path of the file that a row of ``folder`` comes from, with ``recorded_as`` in place of the folder."""
    path = F.col("_metadata.file_path")
    if not recorded_as:
        return path
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath()
    return F.concat(F.lit(recorded_as.rstrip("/") + "/"), F.substring_index(path, own.rstrip("/") + "/", -1))


class RawTable:
    """The raw table in folder ``root``; ``hints`` give types of known fields, ``rules`` are counted for each load."""

    def __init__(self, spark: SparkSession, root: str, hints: dict[str, T.DataType] | None = None,
                 rules: list[Rule] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.hints, self.rules = dict(hints or {}), list(rules or [])
        self._typed: dict[str, Conform] = {}
        self._fields = [tuple(r) for r in self._notes("fields", _FIELDS).collect()]

    # -- reading ---------------------------------------------------------------------

    def _notes(self, name: str, schema: str) -> DataFrame:
        """What the batches noted in ``fields`` or ``counts``: small files of JSON Lines."""
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).json(path) if path_exists(self.spark, path) else \
            self.spark.createDataFrame([], schema)

    def _note(self, name: str, batch_id: int, rows: list[dict]) -> None:
        write_text(self.spark, f"{self.root}/{name}/{batch_id:012d}.json", "".join(json.dumps(r) + "\n" for r in rows))

    def _known(self, before: int | None = None) -> list[tuple]:
        """Fields with a type, as the first batch that held a value of them left them."""
        found = {}
        for batch_id, path, kinds, seen in sorted(self._fields, key=lambda r: r[0]):
            if (before is None or batch_id < before) and set(kinds) - {"null"}:
                found.setdefault(path, (path, set(kinds), (batch_id, *seen)))
        return list(found.values())

    def schema(self) -> T.StructType:
        """All columns of the table as it stands."""
        return self._full(raw_schema(self._known(), self.hints))

    @staticmethod
    def _full(data: T.StructType) -> T.StructType:
        return T.StructType([*data.fields, T.StructField(RESCUE_COL, T.StringType()),
                             T.StructField("_metadata", T._parse_datatype_string(FILE_DETAILS)),
                             T.StructField("ingested_at", T.TimestampType())])

    def table(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/rows/batch_id=*/*.parquet"):
            return self.spark.createDataFrame([], self.schema())
        return self.spark.read.schema(self.schema()).parquet(f"{self.root}/rows").drop("batch_id")

    def stream(self) -> DataFrame:
        """The table as a stream, for tables made from it; start it anew after a refresh that brought new columns."""
        return self.spark.readStream.schema(self.schema()).option("maxFileAge", "1000000d").parquet(
            f"{self.root}/rows").drop("batch_id")

    def counts(self) -> DataFrame:
        """Per load: ``ingested_at``, its ``rows``, and how many of them passed each rule."""
        passed = "".join(f", `passed_{r.name}` bigint" for r in self.rules)
        return self._notes("counts", f"ingested_at timestamp, rows bigint{passed}")

    # -- loading ---------------------------------------------------------------------

    def refresh(self, folder: str, at: dt.datetime | None = None, recorded_as: str | None = None) -> None:
        """Load the files in ``folder`` and its subfolders that haven't been read yet.

        ``at`` is the time of loading, now by default.  ``recorded_as`` takes the place
        of ``folder`` in the stored paths, say where executors see it under another name.
        """
        path = recorded_path(self.spark, folder, recorded_as)
        lines = (self.spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "1000000d").text(folder)
                 .where(~is_blank(F.col("value")))
                 .select(F.col("value").alias("line"), F.struct(
                     path.alias("file_path"), F.col("_metadata.file_size").alias("file_size"),
                     F.col("_metadata.file_modification_time").alias("file_modification_time")).alias("_metadata")))
        # The time comes as data.  As a constant it would be part of the code that Spark makes, and compiles, for a load.
        time = self.spark.createDataFrame([(at or dt.datetime.now(dt.timezone.utc),)], "ingested_at timestamp")
        before = self.spark.conf.get(_LISTING_TASKS)
        self.spark.conf.set(_LISTING_TASKS, str(self.spark.sparkContext.defaultParallelism))  # not a task for each file
        try:
            start_batches(lines.crossJoin(F.broadcast(time)), f"{self.root}/checkpoint", self._load).awaitTermination()
        finally:
            self.spark.conf.set(_LISTING_TASKS, before)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        known = self._known(batch_id)
        if not self._write(lines, batch_id, known):
            return
        self._fields = [r for r in self._fields if r[0] != batch_id]
        # Only lines with a field that has no column are read for types.
        schema = raw_schema(known, self.hints)
        fresh = self._conform(lines, schema).where(self._has_new_field(known)).select("line", "_metadata.*")
        seen = path_kinds(fresh, order=["file_modification_time", "file_path"]).select("path", "kinds", "first_seen").collect()
        typed = {path for path, _, _ in known}
        new = [(batch_id, r.path, r.kinds, [str(x) for x in r.first_seen]) for r in seen if r.path not in typed]
        self._note("fields", batch_id, [dict(zip(("batch_id", "path", "kinds", "first_seen"), r)) for r in new])
        self._fields += new
        if raw_schema(self._known(batch_id + 1), self.hints) != schema:
            self._write(lines, batch_id, self._known(batch_id + 1))

    def _conform(self, lines: DataFrame, schema: T.StructType) -> DataFrame:
        key = schema.json()
        if key not in self._typed:
            self._typed[key] = Conform(schema)
        return self._typed[key](lines)

    def _has_new_field(self, known: list[tuple]):
        """Whether a row's rescued input includes a path that no batch has typed."""
        def paths(schema: T.StructType, prefix: str = ""):
            for f in schema.fields:
                yield prefix + f.name
                if isinstance(f.dataType, T.StructType):
                    yield from paths(f.dataType, f"{prefix}{f.name}.")

        old = {"$", *(path for path, _, _ in known), *paths(raw_schema(known, self.hints)), *paths(LANDING_SCHEMA)}
        return F.size(F.array_except(F.json_object_keys(RESCUE_COL), F.array(*map(F.lit, sorted(old))))) > 0

    def _write(self, lines: DataFrame, batch_id: int, known: list[tuple]) -> bool:
        """Write the batch's rows and counts; whether some line has a new field."""
        schema = raw_schema(known, self.hints)
        seen = Observation()
        rows = self._conform(lines, schema).select(*self._full(schema).fieldNames()).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if(self._has_new_field(known)).alias("new"),
            F.max(F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).alias("at"), *[F.count_if(r.ok()).alias(f"passed_{r.name}") for r in self.rules])
        write_batch(rows, f"{self.root}/rows", batch_id)
        counts = seen.get
        if counts["rows"]:
            passed = {c: n for c, n in counts.items() if c.startswith("passed_")}
            self._note("counts", batch_id, [{"ingested_at": counts["at"], "rows": counts["rows"], **passed}])
        return counts["new"] > 0
