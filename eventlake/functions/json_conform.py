"""Typed reading of JSON text with rescue of everything that does not fit.

Each line is parsed into a VARIANT (``try_parse_json``).  If its shape shows that
all of it fits, it is cast to the schema at once.  Only other lines are taken
apart: their objects are viewed as ``map<string, variant>``, and every column of
the target schema is taken from that map with a strict kind check, all as
built-in Spark expressions.

Rules (a value "misfits" its column when):

* a ``bigint`` column holds a string, a fraction or an out-of-range number;
* a ``double`` column holds a non-number; a ``boolean`` column a non-boolean;
* a ``string`` column holds an object or an array (numbers and booleans fit
  as their decimal text);
* a ``timestamp`` column holds anything but a string that parses as one;
* a struct column holds a non-object; an array column a non-array or an
  element that misfits the element type.  An object in an array misfits if any
  of its fields does or isn't in the schema, so the whole array is rescued.

A misfit reads null and its dotted path is rescued with its raw JSON text.
Fields not in the schema (names compared exactly, case included) are rescued
under their path at any depth.  JSON null is never rescued.  A line that is
not one JSON object gives null data columns and the single rescued key
``$`` holding the whole line.  ``_rescued_data`` is null when nothing was
rescued, otherwise a JSON object keyed by the rescued paths.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUE_COL = "_rescued_data"
_NUMERIC_KINDS = ("BIGINT", "DOUBLE", "FLOAT")

# Kinds that fit a column as they are, by its type; strings for a timestamp still have to parse.
_FITTING = {T.StringType: "STRING", T.LongType: "BIGINT", T.BooleanType: "BOOLEAN", T.TimestampType: "STRING",
            T.DoubleType: r"DOUBLE|BIGINT|DECIMAL\(\d+,\d+\)"}
# Wider objects aren't matched as a whole: Java's patterns recurse for each field.
_MOST_FIELDS = 300


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_decimal(kind: Column) -> Column:
    return kind.startswith("DECIMAL")


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _present(v: Column) -> Column:
    """The field is there and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _leaf(v: Column, dtype: T.DataType, kind: Column | None = None) -> tuple[Column, Column]:
    """(value, fits) for a scalar-typed column, given the variant ``v`` and its kind."""
    kind = _kind(v) if kind is None else kind
    if isinstance(dtype, T.StringType):
        ok = kind.isin("STRING", "BOOLEAN", *_NUMERIC_KINDS) | _is_decimal(kind)
        return F.when(ok, F.variant_get(v, "$", "string")), ok
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = F.when(kind == "BIGINT", F.try_variant_get(v, "$", dtype.simpleString()))
        return value, value.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = kind.isin(*_NUMERIC_KINDS) | _is_decimal(kind)
        return F.when(ok, F.try_variant_get(v, "$", dtype.simpleString())), ok
    if isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
        return F.when(ok, F.variant_get(v, "$", "boolean")), ok
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
        value = F.try_to_timestamp(text) if isinstance(dtype, T.TimestampType) else \
            F.try_to_timestamp(text).cast("timestamp_ntz")
        return value, value.isNotNull()
    if isinstance(dtype, T.DateType):
        text = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
        value = F.try_to_date(text) if hasattr(F, "try_to_date") else F.to_date(text)
        return value, value.isNotNull()
    # Any other type: Spark's own variant cast decides.
    value = F.try_variant_get(v, "$", dtype.simpleString())
    return value, value.isNotNull()


def _array(v: Column, dtype: T.ArrayType) -> tuple[Column, Column]:
    arr = F.when(F.schema_of_variant(v).startswith("ARRAY"), _as_array(v))
    et = dtype.elementType

    def fits(e):
        val, ok = _element(e, et)
        return ~_present(e) | ok

    def conv(e):
        val, ok = _element(e, et)
        return F.when(_present(e), val).cast(et)

    ok = arr.isNotNull() & F.forall(arr, fits)
    return F.when(ok, F.transform(arr, conv)), ok


def _element(v: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, fits) for a value within an array; an object fits only if nothing of it would be lost."""
    if isinstance(dtype, T.ArrayType):
        return _array(v, dtype)
    if not isinstance(dtype, (T.StructType, T.MapType)):
        return _leaf(v, dtype)
    m = F.when(_kind(v).startswith("OBJECT"), _as_map(v))
    if isinstance(dtype, T.MapType):
        ok = m.isNotNull() & F.forall(F.map_values(m), lambda x: ~_present(x) | _element(x, dtype.valueType)[1])
        return F.when(ok, F.transform_values(m, lambda k, x: F.when(
            _present(x), _element(x, dtype.valueType)[0]).cast(dtype.valueType))), ok
    names = F.array(*[F.lit(f.name) for f in dtype.fields]).cast("array<string>")
    ok = m.isNotNull() & F.forall(F.map_entries(m), lambda e: F.array_contains(names, e["key"]) | F.is_variant_null(e["value"]))
    fields = []
    for f in dtype.fields:
        x = F.try_element_at(m, F.lit(f.name))
        value, fits = _element(x, f.dataType)
        ok = ok & (~_present(x) | fits)
        fields.append(F.when(_present(x), value).cast(f.dataType).alias(f.name))
    return F.when(ok, F.struct(*fields)), ok


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _entries(*found: Column) -> Column:
    return F.array(*found).cast("array<struct<k:string,v:string>>")


def _object(m: Column, schema: T.StructType, prefix: str = "") -> Column:
    """An object, given as a map, field by field: its ``row``, its ``misfits`` and the fields ``unknown`` to the schema."""
    def result(row: Column, misfits: Column = _entries(), unknown: Column = _entries()) -> Column:
        return F.struct(row.alias("row"), misfits.alias("misfits"), unknown.alias("unknown"))

    def field(f: T.StructField) -> Column:
        none = F.lit(None).cast(f.dataType)

        def read(v: Column) -> Column:
            misfit = result(none, _entries(F.struct(F.lit(prefix + f.name).alias("k"), F.to_json(v).alias("v"))))
            if isinstance(f.dataType, T.StructType):
                # Cast only values that are objects: a failed cast costs far more.
                found = _let(F.when(_kind(v).startswith("OBJECT"), _as_map(v)), lambda sub: F.when(
                    sub.isNotNull(), _object(sub, f.dataType, f"{prefix}{f.name}.")).otherwise(misfit))
            else:
                value, ok = _array(v, f.dataType) if isinstance(f.dataType, T.ArrayType) else _leaf(v, f.dataType)
                found = F.when(ok, result(value.cast(f.dataType))).otherwise(misfit)
            return F.when(_present(v), found).otherwise(result(none))

        return _let(F.try_element_at(m, F.lit(f.name)), read)

    def whole(fields: Column) -> Column:
        own = F.transform(F.map_entries(F.map_filter(m, lambda k, x: ~F.array_contains(known, k) & ~F.is_variant_null(x))),
                          lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("k"), F.to_json(e["value"]).alias("v")))
        parts = [fields[f"_{i}"] for i in range(len(schema))]
        return result(F.struct(*[part["row"].alias(f.name) for part, f in zip(parts, schema)]).cast(schema),
                      F.concat(_entries(), *[part["misfits"] for part in parts]), F.concat(*[part["unknown"] for part in parts], own))

    known = F.array(*[F.lit(f.name) for f in schema.fields]).cast("array<string>")
    return _let(F.struct(*[field(f).alias(f"_{i}") for i, f in enumerate(schema)]) if len(schema) else F.lit(None), whole)


class _Whole:
    """Reads an object by one cast, if ``schema_of_variant`` says that all of it fits.

    ``shape`` is the pattern of such objects, ``read`` the type to cast them to.  It has
    strings for timestamps, which are in ``times`` as (name, text) and parsed apart.
    """

    def __init__(self, schema: T.StructType, column: str):
        self.times: list[tuple[str, Column]] = []
        self.shape, self.read, value = self._field(schema, F.col(column))
        self.shape = f"^{self.shape}$"
        self.values = [value[f.name] for f in schema.fields]

    def _field(self, dtype: T.DataType, text: Column) -> tuple[str, str, dict | Column]:
        """Pattern, type to read and value of a field; one whose type isn't known here may only be null."""
        if isinstance(dtype, T.StructType):
            found = {f.name: self._field(f.dataType, text.getField(f.name)) for f in dtype.fields}
            known = "|".join(f"{name}: (?:VOID|{shape})" for name, (shape, _, _) in found.items()
                             if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name))
            fields = f"(?:(?:{known})(?:, |(?=>)))*" if known and len(found) <= _MOST_FIELDS else ""
            read = ",".join(f"`{name.replace('`', '``')}`:{read}" for name, (_, read, _) in found.items())
            values = {f.name: (F.when(text.getField(f.name).isNotNull(), F.struct(*[v.alias(n) for n, v in value.items()]))
                               if isinstance(value, dict) else value).cast(f.dataType)
                      for f in dtype.fields for value in [found[f.name][2]]}
            return f"OBJECT<{fields}>", f"struct<{read}>", values
        if isinstance(dtype, T.TimestampType):
            name = f"_t{len(self.times)}"
            self.times.append((name, text))
            return "STRING", "string", F.col(name)
        if isinstance(dtype, T.ArrayType) and type(dtype.elementType) in _FITTING and dtype.elementType != T.TimestampType():
            return f"ARRAY<(?:VOID|{_FITTING[type(dtype.elementType)]})>", dtype.simpleString(), text
        if type(dtype) in _FITTING:
            return _FITTING[type(dtype)], dtype.simpleString(), text
        return "VOID", "string", F.lit(None)


# What ``schema_of_variant`` says of a framed line, up to the shape of the line itself.
FRAME = "OBJECT<h: BIGINT, v: "


def framed(line: Column) -> Column:
    """The line as field ``v`` of a VARIANT whose field ``h`` is the line's hash; null if that isn't JSON.

    The shape of the line can be had from it without a copy of the value.  The line is
    one JSON value and nothing else if :func:`is_framed` holds and there is no third field.
    """
    return F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit(',"h":'), F.xxhash64(line).cast("string"), F.lit("}")))


def is_framed(frame: Column, line: Column) -> Column:
    """Whether the frame ends where it should: text after the line's value can end it early, but not with the hash."""
    return F.try_variant_get(frame, "$.h", "bigint") == F.xxhash64(line)


def parse_record(line: Column) -> Column:
    """The line as a VARIANT if it is one JSON value and nothing else, else null.

    Spark's parser stops after the first value and ignores what follows.  So
    the line is parsed as the first of two array elements, the second being
    the line's hash: text after the value breaks the array or moves the hash.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))
    return F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(line), F.try_variant_get(v, "$[0]", "variant")))[0]


def _one_per_path(entries: Column) -> Column:
    """Entries of a rescue map; values that share a path are kept together as a JSON array."""
    paths = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    merged = F.transform(paths, lambda k: F.struct(k.alias("k"), F.transform(
        F.filter(entries, lambda e: e["k"] == k), lambda e: e["v"]).alias("vs")))
    return F.when(F.size(paths) == F.size(entries), entries).otherwise(F.transform(merged, lambda m: F.struct(
        m["k"].alias("k"), F.when(F.size(m["vs"]) == 1, m["vs"][0]).otherwise(
            F.concat(F.lit("["), F.array_join(m["vs"], ","), F.lit("]"))).alias("v"))))


class Conform:
    """Adds the typed columns of ``schema`` and ``_rescued_data`` parsed from ``line_col``; other columns are kept.

    Building the expressions takes longer than planning a small job, so keep an
    instance to apply it to many batches.
    """

    def __init__(self, schema: T.StructType, line_col: str = "line", rescue_col: str = RESCUE_COL):
        self.line, line = line_col, F.col(line_col)
        self.whole = w = _Whole(schema, "_whole")
        self.fits = F.col("_whole").isNotNull()
        for name, text in w.times:
            self.fits = self.fits & (text.isNull() | F.col(name).isNotNull())
        full = T.StructType([*schema.fields, T.StructField(rescue_col, T.StringType())])

        def row(values: list[Column], rescued: Column) -> Column:
            return F.struct(*[v.cast(f.dataType).alias(f.name) for v, f in zip([*values, rescued], full)])

        def by_field(m: Column) -> Column:
            no_object = row([F.lit(None)] * len(schema), F.to_json(F.create_map(F.lit("$"), line)))
            return F.when(m.isNull(), no_object).otherwise(_let(_object(m, schema), lambda o: row(
                [o["row"][f.name] for f in schema], _let(F.concat(o["misfits"], o["unknown"]), lambda rescued: F.when(
                    F.size(rescued) > 0, F.to_json(F.map_from_entries(_one_per_path(rescued))))))))

        # Only lines that don't fit as a whole are taken apart.
        typed = F.when(F.col("_fits"), row(w.values, F.lit(None))).otherwise(_let(_as_map(parse_record(line)), by_field))
        # The typed columns leave through a one-row generator: a filter on them
        # (say, on the rescue column) then stays above it instead of being pushed
        # below the parse with all of it inlined into the condition.
        self.typed = F.inline(F.array(typed))

    def __call__(self, df: DataFrame) -> DataFrame:
        keep, line = list(df.columns), F.col(self.line)
        framed_lines = df.withColumn("_v", framed(line))
        whole = framed_lines.select(*keep, F.when(
            F.schema_of_variant("_v").rlike(f"^{FRAME}{self.whole.shape[1:-1]}>$") & is_framed(F.col("_v"), line),
            F.variant_get("_v", "$.v", self.whole.read)).alias("_whole"))
        timed = whole.select("*", *[F.try_to_timestamp(text).alias(name) for name, text in self.whole.times])
        return timed.withColumn("_fits", self.fits).select(*keep, self.typed)


def conform_json(df: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """``df`` with the typed columns of ``schema`` and ``_rescued_data`` parsed from ``line_col``."""
    return Conform(schema, line_col)(df)


def rescued_paths(rescue: Column) -> Column:
    """The sorted distinct paths named in a ``_rescued_data`` value."""
    return F.array_sort(F.array_distinct(F.json_object_keys(rescue)))


def is_blank(line: Column) -> Column:
    """Empty or white-space-only line (no record)."""
    return line.rlike(r"^\s*$")
