"""Schema inference and evolution for JSON text.

Inference is one distributed pass.  Lines with the same fields and kinds of
values are counted together, by what ``schema_of_variant`` says of them, and one
example of each such shape is flattened, with higher-order functions, into
(path, kind) entries for all of its fields, which are aggregated per path.  A
pass flattens ``LEVELS`` levels; what is nested deeper goes through further
passes.  Only that per-path
summary - one row per distinct field path, i.e. the size of the schema -
reaches the driver, where the kinds are resolved into a ``StructType``:

* only integers give ``bigint``; integers and fractions give ``double``;
* only booleans give ``boolean``; only objects give a struct of the children;
* only arrays give ``array<T>``, ``T`` by the same rules over the elements;
* anything else (a string anywhere, or kinds that disagree) gives ``string``
  and hides the field's children.

A schema for storage leaves out fields whose type isn't known yet: those seen
only as null, as ``{}`` or as ``[]``.  They become columns with the first value
that has a type.  A report of what was seen lists nulls as ``string``.

Hints (dotted path -> Spark type) override inference; a hinted child makes
its parent a struct whatever else the parent held.  Strings are never read
as dates or times unless a hint says so.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import FRAME, framed, is_framed, parse_record
from eventlake.session import stored

LEVELS = 6
_ARRAY_MARK = "[]"

# Shapes that don't tell all kinds: arrays of anything but one plain type, and names that need quotes.
_UNCLEAR = r"`|ARRAY<(?!(STRING|BIGINT|BOOLEAN|DOUBLE|VOID)>)"
# What turns any other shape into a JSON text of that shape, step by step.
_EXAMPLE = [("ARRAY<VOID>", "[]"), (r"ARRAY<(\w+)>", "[$1]"), ("OBJECT<", "{"), (">", "}"), (r"(\w+): ", '"$1":'),
            (r"(?<=[:\[])STRING", '""'), (r"(?<=[:\[])BIGINT", "0"), (r"(?<=[:\[])BOOLEAN", "true"),
            (r"(?<=[:\[])DOUBLE", "1e99"), (r"(?<=:)VOID", "null"), (r"(?<=:)DECIMAL\((19|[23]\d),0\)", "0"),
            (r"(?<=:)DECIMAL\(\d+,\d+\)", "0.5")]


def _kind_from_schema(s: Column) -> Column:
    """Kind of a JSON value from its ``schema_of_variant`` text."""
    return (F.when(s == "VOID", F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("obj"))
            .when(s.startswith("ARRAY"), F.lit("arr"))
            .when(s == "STRING", F.lit("str"))
            .when(s == "BIGINT", F.lit("int"))
            .when(s == "BOOLEAN", F.lit("bool"))
            # Integers of up to 18 digits are BIGINT, so a short decimal was written as a fraction, like 1.0.
            .when(s.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("int"))
            .otherwise(F.lit("frac")))


def _entry(path: Column, v: Column) -> Column:
    return F.struct(path.alias("p"), v.alias("v"), F.schema_of_variant(v).alias("s"))


def _children(x):
    # Casts are attempted only on values known to be objects or arrays: a
    # failed cast is far more expensive than reading the kind.
    obj = F.when(x["s"].startswith("OBJECT"), F.try_variant_get(x["v"], "$", "map<string,variant>"))
    arr = F.when(x["s"].startswith("ARRAY"), F.try_variant_get(x["v"], "$", "array<variant>"))
    from_obj = F.transform(F.map_entries(F.coalesce(obj, F.create_map().cast("map<string,variant>"))),
                           lambda e: _entry(F.concat(x["p"], F.lit("."), e["key"]), e["value"]))
    from_arr = F.transform(F.coalesce(arr, F.array().cast("array<variant>")),
                           lambda e: _entry(F.concat(x["p"], F.lit(_ARRAY_MARK)), e))
    return F.concat(from_obj, from_arr)


def _field_entries(values: DataFrame, keep: list[str], lines: bool) -> DataFrame:
    """One row per field in the JSON text ``_json``, ``LEVELS`` levels deep: ``keep``, path, kind, rest.

    ``rest`` is the text of an object or array on the last level, whose own
    fields are still to be read.  With ``lines`` a text counts only if it is
    one object; otherwise it is such a rest, found at ``_path``.  Children of
    objects get ``parent.child``; elements of arrays get ``parent[]``.  Each
    level is its own projection over the previous level's column, so every
    level is computed once.
    """
    if lines:
        fields = F.map_entries(F.try_variant_get(parse_record(F.col("_json")), "$", "map<string,variant>"))
        top = F.transform(fields, lambda e: _entry(e["key"], e["value"]))
    else:
        top = F.flatten(F.transform(F.array(_entry(F.col("_path"), F.parse_json("_json"))), _children))
    cur = values.select(*keep, top.alias("_l0"))
    names = ["_l0"]
    for i in range(1, LEVELS):
        cur = cur.select(*keep, *names, F.flatten(F.transform(F.col(names[-1]), _children)).alias(f"_l{i}"))
        names.append(f"_l{i}")
    no_rest = F.lit(None).cast("string")

    def entries(name: str):
        def rest(x):
            return F.when(x["s"].startswith("OBJECT") | x["s"].startswith("ARRAY"), F.to_json(x["v"]))
        return F.transform(F.col(name), lambda x: F.struct(
            x["p"].alias("path"), _kind_from_schema(x["s"]).alias("kind"),
            (rest(x) if name == names[-1] else no_rest).alias("rest")))

    # explode_outer: plain explode would make Spark infer a non-empty filter
    # and push it, with the whole parse inlined, below the staged levels.
    return (cur.select(*keep, F.concat(*[entries(n) for n in names]).alias("_entries"))
            .select(*keep, F.explode_outer("_entries").alias("e"))
            .where(F.col("e").isNotNull()).select(*keep, "e.path", "e.kind", "e.rest"))


def _examples(lines: DataFrame, line_col: str, by: list[str], order: list[str]) -> DataFrame:
    """One JSON text ``_json`` for all lines of a shape: ``by``, how many they are and, with ``order``, the first of them.

    A line of a shape that doesn't tell all kinds stands for itself.
    """
    keep = list(dict.fromkeys([*by, *order]))
    shaped = lines.select(*keep, F.col(line_col).alias("_line"), framed(F.col(line_col)).alias("_v")).select(
        *keep, "_line", F.when(is_framed(F.col("_v"), F.col("_line")), F.schema_of_variant("_v")).alias("_s"))
    # Most shapes have neither quotes nor arrays, which is seen faster without the pattern.
    unclear = (F.col("_s").contains("`") | F.col("_s").contains("ARRAY<")) & F.col("_s").rlike(_UNCLEAR)
    shape = F.when(F.col("_s").startswith(f"{FRAME}OBJECT<"),
                   F.when(unclear, F.col("_line")).otherwise(F.col("_s")))
    # Counting by all of ``order`` but its last column needs only sums and minima of numbers, so nothing is sorted.
    last = [c for c in order[-1:] if c not in by]
    groups = shaped.select(*keep, shape.alias("_shape")).groupBy(*[c for c in keep if c not in last], "_shape").agg(
        F.count(F.lit(1)).alias("_lines"), *[F.min(c).alias(c) for c in last])
    first = [F.min(F.struct(*order)).alias("_first")] if order else []
    # The frame goes.  What a line had after its object is then no JSON, and is left out when its fields are read.
    text = F.regexp_replace("_shape", f"^{FRAME}|>$", "")
    for pattern, json in _EXAMPLE:
        text = F.regexp_replace(text, pattern, json)
    return groups.groupBy(*by, "_shape").agg(F.sum("_lines").alias("_lines"), *first).withColumn(
        "_json", F.when(F.col("_shape").startswith("OBJECT<"), text).otherwise(F.col("_shape"))).drop("_shape")


def path_kinds(lines: DataFrame, line_col: str = "line", by: list[str] | None = None,
               order: list[str] | None = None) -> DataFrame:
    """Per field path (and ``by`` columns): the set of kinds seen and lines holding it.

    ``order`` columns, if given, yield ``first_seen`` - the smallest struct of
    them among lines holding the path - to order new columns by appearance.
    The summary is written to the shared folder; fields are read however deep
    they are nested.
    """
    by, order = list(by or []), list(order or [])
    keep = [*by, "_lines", *(["_first"] if order else [])]
    aggs = [F.collect_set("kind").alias("kinds"), F.sum("_lines").alias("occurrences")]
    if order:
        aggs.append(F.min("_first").alias("first_seen"))
    entries = _field_entries(_examples(lines, line_col, by, order), keep, lines=True)
    found = None
    while True:
        part = stored(entries.groupBy("path", *by).agg(*aggs, F.max(F.col("rest").isNotNull()).alias("_deeper")),
                      "field-paths")
        found = part if found is None else found.unionByName(part)
        if part.where("_deeper").isEmpty():
            return found.drop("_deeper")
        rests = stored(entries.where(F.col("rest").isNotNull())
                       .select(*keep, F.col("path").alias("_path"), F.col("rest").alias("_json")), "nested-values")
        entries = _field_entries(rests, keep, lines=False)


@dataclass
class _Node:
    kinds: set = field(default_factory=set)
    children: dict = field(default_factory=dict)
    hint: T.DataType | None = None
    forced_struct: bool = False
    order: tuple = ()


def _tree(summary: list[tuple[str, set, tuple]], hints: dict[str, T.DataType]) -> _Node:
    root = _Node(kinds={"obj"})

    def node_for(path: str, create: bool = True) -> _Node:
        cur = root
        # Element paths use "[]" segments: "tags[]" is the element of "tags".
        for raw in path.split("."):
            name, n_arr = raw, 0
            while name.endswith(_ARRAY_MARK):
                name, n_arr = name[: -len(_ARRAY_MARK)], n_arr + 1
            cur = cur.children.setdefault(name, _Node())
            for _ in range(n_arr):
                cur = cur.children.setdefault(_ARRAY_MARK, _Node())
        return cur

    # A field counts from its first value that isn't null.
    for path, kinds, order in sorted(summary, key=lambda row: set(row[1]) <= {"null"}):
        n = node_for(path)
        if n.kinds and set(kinds) <= {"null"}:
            continue
        n.kinds |= set(kinds)
        n.order = min(n.order, tuple(order)) if n.order else tuple(order)
    for path, dtype in hints.items():
        parts = path.split(".")
        cur = root
        for i, p in enumerate(parts):
            cur = cur.children.setdefault(p, _Node())
            if i < len(parts) - 1:
                cur.forced_struct = True
        cur.hint = dtype
    return root


def _resolve(n: _Node, report: bool = False) -> T.DataType | None:
    """Type of a field; None while it isn't known (a ``report`` gives string, or an empty struct)."""
    if n.hint is not None:
        return n.hint
    k = n.kinds - {"null"}
    if n.forced_struct or k == {"obj"} or (not n.kinds and any(c != _ARRAY_MARK for c in n.children)):
        # Forced by a hinted child, only objects, or known here only as the parent
        # of a field seen in this summary (its own kinds were settled earlier).
        found = _struct_of(n, report)
        return found if found.fields or report else None
    if not k:
        return T.StringType() if report else None
    if k == {"int"}:
        return T.LongType()
    if k <= {"int", "frac"}:
        return T.DoubleType()
    if k == {"bool"}:
        return T.BooleanType()
    if k == {"arr"}:
        el = n.children.get(_ARRAY_MARK)
        element = _resolve(el, report) if el is not None else (T.StringType() if report else None)
        return T.ArrayType(element, True) if element is not None else None
    return T.StringType()


def _first_order(n: _Node) -> tuple:
    if n.order:
        return n.order
    kids = [_first_order(c) for c in n.children.values()]
    kids = [k for k in kids if k]
    return min(kids) if kids else ()


def _struct_of(n: _Node, report: bool = False) -> T.StructType:
    """Struct of a node's children in order of first appearance.

    Hinted fields never seen come last, in hint order.  Of siblings whose
    names differ only in case, the hinted one, else the first seen, is kept;
    the others are left out so their input is rescued (a ``report`` lists all).
    """
    kids = [(name, c, _resolve(c, report)) for name, c in n.children.items() if name != _ARRAY_MARK]
    kids = [kid for kid in kids if kid[2] is not None]
    kids.sort(key=lambda kid: (0, _first_order(kid[1]), kid[0]) if _first_order(kid[1]) else (1, (), ""))
    chosen: dict[str, tuple[str, _Node]] = {}
    for name, c, _ in kids:
        low = name if report else name.lower()
        if low not in chosen or (c.hint is not None and chosen[low][1].hint is None):
            chosen[low] = (name, c)
    keep = {name for name, _ in chosen.values()}
    return T.StructType([T.StructField(name, dtype, True) for name, _, dtype in kids if name in keep])


def resolve_schema(summary: list[tuple[str, set, tuple]], hints: dict[str, T.DataType] | None = None,
                   report: bool = False) -> T.StructType:
    """Resolve (path, kinds, order) rows plus hints into a ``StructType``.

    The schema is fit for storage; a ``report`` of what was seen also has the
    fields without a known type and those whose names differ only in case.
    """
    return _struct_of(_tree(summary, dict(hints or {})), report)


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, Spark type name) for every non-struct field of ``schema``."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, prefix + f.name + "."))
        else:
            out.append((prefix + f.name, f.dataType.simpleString()))
    return out


def hints_from(df: DataFrame) -> dict[str, T.DataType]:
    """Read a (field_path, spark_type) hints table (configuration-sized)."""
    return {r.field_path: T._parse_datatype_string(r.spark_type)
            for r in df.select("field_path", "spark_type").collect()}


def has_type(kinds: Column) -> Column:
    """Whether a set of kinds holds more than null."""
    return F.size(F.array_remove(kinds, "null")) > 0


def first_run_summary(lines: DataFrame, run_col: str, order: list[str], line_col: str = "line") -> DataFrame:
    """Per field path: the first run holding it, and the kinds and first position that type it.

    A field is typed by the first run with a value that isn't null.  Resolving
    these rows gives exactly the schema that run-by-run evolution reaches (types
    never change afterwards), without replaying the runs one by one.
    """
    per_run = path_kinds(lines, line_col, by=[run_col], order=[run_col] + list(order))
    typing = F.struct(~has_type(F.col("kinds")), F.col(run_col), "first_seen", "kinds")
    return (per_run.groupBy("path")
            .agg(F.min(F.struct(F.col(run_col).alias("run"), "occurrences")).alias("first"), F.min(typing).alias("t"))
            .select("path", F.col("first.run").alias("first_run"), "t.kinds", "t.first_seen",
                    F.col("first.occurrences").alias("lines_in_first_run")))


def summary_rows(summary: DataFrame) -> list[tuple[str, set, tuple]]:
    """Collect a per-path summary (one row per field path: schema-sized)."""
    return [(r.path, set(r.kinds), tuple(r.first_seen)) for r in
            summary.select("path", "kinds", "first_seen").collect()]


def infer_schema(lines: DataFrame, line_col: str = "line", hints: dict[str, T.DataType] | None = None,
                 report: bool = False) -> T.StructType:
    """Infer the schema of all JSON-object lines of ``lines``."""
    s = path_kinds(lines, line_col).select("path", "kinds").collect()
    return resolve_schema([(r.path, set(r.kinds), (r.path,)) for r in s], hints, report)
