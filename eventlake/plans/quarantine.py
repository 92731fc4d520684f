"""Keeping raw rows that didn't fit apart from the others, and repairing them later."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import RESCUE_COL, conform_json, parse_record
from eventlake.functions.keys import resolve_key
from eventlake.plans.bronze import bronze_rows
from eventlake.plans.clean import clean_first_seen, gold
from eventlake.session import new_work_dir, stored


@dataclass
class SplitTables:
    """The raw table without quarantined rows, the quarantine with their lines, and the rows of both by run."""

    raw: DataFrame
    quarantine: DataFrame
    counts: DataFrame

    def clean(self) -> DataFrame:
        return clean_first_seen(self.raw)

    def daily(self) -> DataFrame:
        return gold(self.clean())


def split_rows(rows: DataFrame) -> SplitTables:
    """Store raw rows that kept their lines in two tables, in one pass: those with rescued input go into quarantine."""
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "raw-and-quarantine")
    marked = rows.withColumn("quarantined", F.col(RESCUE_COL).isNotNull())
    marked.write.partitionBy("quarantined").parquet(path)
    both = spark.read.schema(marked.schema).parquet(path)
    unparseable = F.array_contains(F.json_object_keys(RESCUE_COL), "$")
    quarantine = both.where("quarantined").select(
        "source_file", "line_number", "line", F.when(unparseable, "unparseable").otherwise("misfit").alias("reason"), "ingested_at")
    raw = both.where("NOT quarantined").drop("quarantined", "line", "file_id", "run_id")
    counts = both.groupBy("run_id").agg(F.count_if(~F.col("quarantined")).alias("raw_rows"),
                                        F.count_if("quarantined").alias("quarantined_rows"))
    return SplitTables(raw, quarantine, stored(counts, "quarantine-counts"))


def bronze_quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that did not fit, with their original text, as the quarantine table."""
    return split_rows(bronze_rows(spark, root, keep_lineage=True)).quarantine


# --- repairs --------------------------------------------------------------------

def _mended(value: Column, dtype: T.DataType) -> Column:
    """A JSON value with known producer faults put right, as far as ``dtype`` tells what was meant."""
    if isinstance(dtype, T.LongType):
        text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        number = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
        return F.coalesce(F.parse_json(number.cast("string")), value)
    if isinstance(dtype, T.StructType):
        members = F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))
        return F.coalesce(F.parse_json(F.to_json(_mended_members(members, dtype))), value)
    return value


def _mended_members(members: Column, schema: T.StructType) -> Column:
    """The members of an object under the names of ``schema``, where they differ from those only in case.

    A name that the object spells in several ways stays as it is.
    """
    names = F.create_map(*[F.lit(x) for f in schema.fields for x in (f.name.lower(), f.name)])
    spelled = F.transform(F.map_keys(members), F.lower)
    renamed = F.transform(F.map_entries(members), lambda e: F.struct(F.when(
        F.size(F.filter(spelled, lambda k: k == F.lower(e["key"]))) == 1,
        F.coalesce(F.try_element_at(names, F.lower(e["key"])), e["key"])).otherwise(e["key"]).alias("key"), e["value"].alias("value")))

    def mended(name: Column, value: Column) -> Column:
        out = value
        for f in schema.fields:
            if isinstance(f.dataType, (T.LongType, T.StructType)):
                out = F.when(name == f.name, _mended(value, f.dataType)).otherwise(out)
        return out

    return F.transform_values(F.map_from_entries(renamed), mended)


def repaired_line(line: Column, schema: T.StructType) -> Column:
    """The line without known producer faults, or null if it isn't one object.

    An array of one object reads as that object, names that differ from a column's only
    in case as that column, and digits in quotes as a number where one is expected.
    """
    record = parse_record(line)
    only = F.try_variant_get(record, "$", "array<variant>")
    object_ = F.when(F.schema_of_variant(record).startswith("ARRAY"), F.when(F.size(only) == 1, only[0])).otherwise(record)
    members = F.when(F.schema_of_variant(object_).startswith("OBJECT"), F.try_variant_get(object_, "$", "map<string,variant>"))
    return F.to_json(_mended_members(members, schema))


def replay_quarantine(tables: SplitTables) -> tuple[DataFrame, SplitTables]:
    """Load the quarantined lines that a repair makes fit: returns those rows, and the tables after it.

    A line is loaded only if nothing of it would be rescued.  It keeps its time of
    loading, so its event counts on the day when it came.  As loaded lines leave the
    quarantine, doing this again loads nothing twice.
    """
    data = T.StructType(tables.raw.schema.fields[:tables.raw.columns.index(RESCUE_COL)])
    lines = tables.quarantine.withColumn("repaired", repaired_line(F.col("line"), data)).where("repaired IS NOT NULL")
    fits = stored(conform_json(lines, data, "repaired").where(F.col(RESCUE_COL).isNull()).drop("line", "reason", "repaired"), "repaired")
    keys = lambda df: df.select(resolve_key("event_id", "id").alias("key"))
    # Stored keys are probed with the few repaired ones, so only matches are left to meet them again.
    known = keys(tables.raw).join(keys(fits), "key", "left_semi").distinct().withColumn("known", F.lit(True))
    loaded = fits.withColumn("key", resolve_key("event_id", "id")).join(known, "key", "left").select(
        *data.names, "source_file", "line_number", (F.col("key").isNotNull() & F.col("known").isNull()).alias("is_new_event"))
    left = stored(tables.quarantine.join(fits.select("source_file", "line_number"), ["source_file", "line_number"], "left_anti"), "quarantine")
    return loaded, SplitTables(tables.raw.unionByName(fits), left, tables.counts)


def replay_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines that repairs bring into the raw table, and whether each is an event that it lacked."""
    return replay_quarantine(split_rows(bronze_rows(spark, root, keep_lineage=True)))[0]
