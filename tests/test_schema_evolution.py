"""Odd lines that a raw table must take in: deep nesting, late types, names of the library's own columns."""

import datetime as dt

from eventlake.operators import schema
from eventlake.plans import bronze
from eventlake.plans.medallion import Medallion
from eventlake.sources.landing import Landing

T0 = dt.datetime(2024, 1, 1)
FILES = ("file_id long, file_path string, landing_root string, line_ending string, file_size long, "
         "modified_at timestamp, landed_at timestamp")


def _landing(spark, files):
    """Landing zone with one file an hour, given the lines of each; all lines in this module are made up."""
    rows = [(i, f"f{i}.jsonl", "events", "lf", 1, T0, T0 + dt.timedelta(hours=i)) for i in range(len(files))]
    lines = [(i, n + 1, line) for i, ls in enumerate(files) for n, line in enumerate(ls)]
    return Landing(spark.createDataFrame(rows, FILES),
                   spark.createDataFrame(lines, "file_id long, line_number int, line string"))


def _runs(spark, n):
    return spark.createDataFrame([(i + 1, T0 + dt.timedelta(hours=i, minutes=30)) for i in range(n)],
                                 "run_id long, started_at timestamp")


def test_fields_are_found_at_any_depth(spark):
    deep = '{"a":' * 14 + "1" + "}" * 14
    nested = '{"b":' + "[" * 15 + "true" + "]" * 15 + "}"
    lines = spark.createDataFrame([(deep,), (nested,), ('{"c":1.0}',), ('{"c":2}',), ('{"d":null}',)], "line string")
    got = dict(schema.leaf_paths(schema.infer_schema(lines, report=True)))
    assert got == {".".join("a" * 14): "bigint", "b": "array<" * 15 + "boolean" + ">" * 15, "c": "double",
                   "d": "string"}


def test_lines_of_one_shape_are_read_for_types_once(spark):
    """A thousand lines need one example; arrays of mixed kinds and odd names stand for themselves."""
    many = spark.range(1000).selectExpr(
        """concat('{"k":"', id, '","n":', id, ',"big":12345678901234567890,"f":1.5,"e":1e300,"o":{"STRING":null,"b":true},"t":["x"],"v":[]}') as line""")
    odd = spark.createDataFrame([('{"a-b":[1,"x"],"c":[{"d":1},{"d":2.5}]}',), ("[1]",), ("no json",)], "line string")
    lines = many.union(odd)
    assert schema._examples(lines, "line", [], []).where("_json is not null").count() == 2
    found = {r.path: (set(r.kinds), r.occurrences) for r in schema.path_kinds(lines).collect()}
    assert found == {"k": ({"str"}, 1000), "n": ({"int"}, 1000), "big": ({"int"}, 1000), "f": ({"frac"}, 1000), "e": ({"frac"}, 1000),
                     "o": ({"obj"}, 1000), "o.STRING": ({"null"}, 1000), "o.b": ({"bool"}, 1000), "t": ({"arr"}, 1000),
                     "t[]": ({"str"}, 1000), "v": ({"arr"}, 1000), "a-b": ({"arr"}, 1), "a-b[]": ({"int", "str"}, 2),
                     "c": ({"arr"}, 1), "c[]": ({"obj"}, 2), "c[].d": ({"int", "frac"}, 2)}


def test_no_line_stops_a_refresh_and_types_wait_for_values(spark, tmp_path):
    first = ['{"event_id":"a","late":null,"empty":{},"list":[],"source_file":"mine","Run_Id":7,"_rescued_data":1}',
             '{"payload.y":1,"payload":{"y":2}}']
    second = ['{"event_id":"b","late":7,"empty":{"n":true},"list":[1.5]}']
    landing, runs = _landing(spark, [first, second]), _runs(spark, 2)
    stepwise = Medallion(spark, str(tmp_path / "steps"), landing)
    stepwise.refresh(runs.where("run_id = 1"))
    before = {r.event_id: r for r in stepwise.table("bronze").collect()}
    assert set(before) == {"a", None} and before["a"].source_file == "f0.jsonl"
    assert all(f'"{name}"' in before["a"]._rescued_data for name in ("source_file", "Run_Id", "_rescued_data", "empty"))
    stepwise.refresh(runs)
    at_once = Medallion(spark, str(tmp_path / "once"), landing)
    at_once.refresh(runs)
    for pipeline in (stepwise, at_once):
        rows = {r.event_id: r for r in pipeline.table("bronze").collect()}
        assert len(rows) == 3 and rows["a"].late is None
        assert (rows["b"].late, rows["b"].empty.n, rows["b"].list) == (7, True, [1.5])
        assert rows["b"]._rescued_data is None


def test_equal_bytes_whatever_the_line_endings(spark, tmp_path):
    """A carriage return at the end of a line, or as part of its ending, is the same byte."""
    files = [(1, "a", "crlf"), (2, "b", "lf"), (3, "c", "lf"), (4, "d", "crlf"), (5, "e", "lf")]
    spark.createDataFrame([(i, p, "events", e, 1, T0, T0 + dt.timedelta(hours=i)) for i, p, e in files],
                          FILES).write.parquet(str(tmp_path / "landing_files.parquet"))
    spark.createDataFrame([(1, 1, "x"), (2, 1, "x\r"), (3, 1, "x")], "file_id long, line_number int, line string"
                          ).write.parquet(str(tmp_path / "landing_lines.parquet"))
    got = {tuple(r) for r in bronze.duplicate_file_content(spark, str(tmp_path)).collect()}
    assert got == {(2, "b", 1), (5, "e", 4)}
