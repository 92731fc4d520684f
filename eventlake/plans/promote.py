"""Turning rescued fields into columns of a raw table, from the table's own rows.

A table with a frozen schema keeps new fields only as text in ``_rescued_data``.  When
its schema is widened later, the landed files may be gone, so types and values of the
new columns come from that text, by the same rules that type landed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import RESCUE_COL, conform_json
from eventlake.operators.schema import first_run_summary, hints_from, summary_rows
from eventlake.plans.bronze import bronze_events_frozen_schema, raw_schema
from eventlake.session import stored
from eventlake.sources.tables import read_table


def _rescued_object(rescued: Column) -> Column:
    """The rescued input as one JSON object, each field under its whole path: ``{"payload.y": 1}``."""
    return F.to_json(F.transform_values(F.from_json(rescued, "map<string,string>"), lambda path, text: F.parse_json(text)))


def _new_fields(old: T.StructType, new: T.StructType, prefix: str = "") -> list[T.StructField]:
    """Fields that only ``new`` has, named by their paths."""
    out = []
    for f in new.fields:
        if f.name not in old.fieldNames():
            out.append(T.StructField(prefix + f.name, f.dataType))
        elif isinstance(f.dataType, T.StructType) and isinstance(old[f.name].dataType, T.StructType):
            out += _new_fields(old[f.name].dataType, f.dataType, f"{prefix}{f.name}.")
    return out


def _widened(have, old: T.StructType, new: T.StructType, prefix: str = "") -> list[Column]:
    """The fields of ``new``: those of ``old`` by ``have``, the others from the columns named by their paths."""
    out = []
    for f in new.fields:
        if f.name not in old.fieldNames():
            value = F.col(f"`{prefix}{f.name}`")
        elif isinstance(f.dataType, T.StructType) and isinstance(old[f.name].dataType, T.StructType):
            value = have(f.name)
            value = F.when(value.isNotNull(), F.struct(*_widened(value.getField, old[f.name].dataType, f.dataType, f"{prefix}{f.name}.")))
        else:
            value = have(f.name)
        out.append(value.alias(f.name))
    return out


def promote_rescued(rows: DataFrame, hints: dict[str, T.DataType], load: str = "ingested_at") -> DataFrame:
    """``rows`` of a raw table with a column for every rescued field that can have one.

    A field takes its type from ``hints``, else from the first ``load`` with a value of
    it.  Values that don't fit stay rescued, as does all that has no column: misfits of
    older columns, names that differ only in case, and whole lines.  Rows stay as many.
    Fields whose own name holds a dot count as nested ones.
    """
    columns = rows.columns
    data = T.StructType(rows.schema.fields[:columns.index(RESCUE_COL)])
    whole_line = F.array_contains(F.json_object_keys(RESCUE_COL), "$")
    lines = rows.withColumn("_line", F.when(~whole_line, _rescued_object(F.col(RESCUE_COL))))
    found = summary_rows(first_run_summary(lines.where("_line is not null"), load, [], "_line"))
    schema = raw_schema(found, hints)
    typed = conform_json(lines.withColumnRenamed(RESCUE_COL, "_before"), T.StructType(_new_fields(data, schema)), "_line")
    rescued = F.when(F.col("_line").isNull(), F.col("_before")).otherwise(F.col(RESCUE_COL))
    return typed.select(*_widened(F.col, data, schema), rescued.alias(RESCUE_COL), *columns[len(data) + 1:])


def promote_rescued_fields(spark: SparkSession, root: str) -> DataFrame:
    """The raw table of a frozen schema, widened by all fields that it had rescued.

    The name ``raw_events_widened`` in the session shows the frozen table until the
    widened one is written.
    """
    stored(bronze_events_frozen_schema(spark, root), "frozen-raw").createOrReplaceTempView("raw_events_widened")
    hints = hints_from(read_table(spark, root, "field_hints"))
    stored(promote_rescued(spark.table("raw_events_widened"), hints), "widened-raw").createOrReplaceTempView("raw_events_widened")
    return spark.table("raw_events_widened")
