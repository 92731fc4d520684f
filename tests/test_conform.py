"""Typed reading of JSON lines with rescue of misfits."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import Conform, conform_json
from eventlake.operators import schema as schema_ops
from eventlake.plans.bronze import LANDING_SCHEMA

# Edge-case records made up for the test: each line with the rescued paths
# and the key the clean layer resolves (None: the row has no key).
CASES = [
    ('{"event_id":"a","payload":{"x":1}}', [], "a"),
    ('{"id":"b"}', [], "b"),
    ('{"event_id":"c","id":"other"}', [], "c"),
    ('{"event_id":"","id":"d"}', [], ""),
    ('{"event_id":12}', [], "12"),
    ('{"event_id":"e","payload":{"x":null}}', [], "e"),
    ('{"event_id":"f","payload":{"x":"oops","value":7}}', ["payload.x"], "f"),
    ('{"event_id":"g","payload":{"value":1.5}}', ["payload.value"], "g"),
    ('{"event_id":"h","payload":"text"}', ["payload"], "h"),
    ('{"event_id":"i","extra":1}', ["extra"], "i"),
    ('{"Event_ID":"j"}', ["Event_ID"], None),
    ('{"payload":{"x":9}}', [], None),
    ('{"event_id":"k",', ["$"], None),
    ('[{"event_id":"l"}]', ["$"], None),
    ('{"event_id":{"nested":1}}', ["event_id"], None),
    ('{"event_id":"m"}{"event_id":"n"}', ["$"], None),
    ('{"event_id":"m"},{"event_id":"n"}', ["$"], None),
    ('{"event_id":"m"} trailing', ["$"], None),
    ('{"event_id":"m"}]', ["$"], None),
    ('{"event_id":"m"}} trailing', ["$"], None),
    ('{"event_id":"m"},"h":1', ["$"], None),
    ('{"event_id":"m"},"h":1} trailing', ["$"], None),
    ('{"event_id":"m"},"w":{"event_id":"n"}', ["$"], None),
    ('{"event_id":"o","payload.y":1,"payload":{"y":2}}', ["payload.y"], "o"),
]


def test_frozen_schema_edge_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "n int, line string")
    rows = {r.n: r for r in conform_json(df, LANDING_SCHEMA).collect()}
    for i, (line, paths, key) in enumerate(CASES):
        r = rows[i]
        rescued = sorted(json.loads(r._rescued_data)) if r._rescued_data else []
        assert rescued == sorted(paths), line
        got_key = r.event_id if r.event_id is not None else r.id
        assert got_key == key, line
    assert rows[6].payload.value == 7 and rows[6].payload.x is None
    assert rows[8].payload is None
    assert json.loads(rows[12]._rescued_data)["$"] == CASES[12][0]


def test_evolved_columns_and_types(spark):
    schema = T.StructType.fromDDL(
        "event_id string, payload struct<value: bigint, y: bigint>, ts timestamp, tags array<string>")
    lines = ['{"event_id":"m","tags":["a",1],"ts":"2026-11-12T01:51:45.5+02:00","payload":{"y":3}}',
             '{"event_id":"n","tags":"x","ts":"not a time"}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = conform_json(df, schema).collect()
    assert rows[0].tags == ["a", "1"] and rows[0].payload.y == 3 and rows[0]._rescued_data is None
    assert rows[0].ts is not None
    assert sorted(json.loads(rows[1]._rescued_data)) == ["tags", "ts"]


def test_inference_rules(spark):
    lines = ['{"a":1,"b":1,"c":true,"d":{"e":"s"},"f":[1,2],"g":null,"h":"x","Event_ID":"q","event_id":"r"}',
             '{"a":2,"b":2.5,"c":false,"d":{"e":"t"},"f":[3],"g":null,"h":{"k":1}}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = dict(schema_ops.leaf_paths(schema_ops.infer_schema(df, report=True)))
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d.e": "string", "f": "array<bigint>",
                   "g": "string", "h": "string", "Event_ID": "string", "event_id": "string"}
    hinted = dict(schema_ops.leaf_paths(schema_ops.infer_schema(
        df, hints={"h.k": T.LongType()}, report=True)))
    assert hinted["h.k"] == "bigint"


def test_values_of_one_rescued_path_stay_together(spark):
    df = spark.createDataFrame([('{"payload.y":1,"payload":{"y":2}}',)], "line string")
    rescued = json.loads(conform_json(df, LANDING_SCHEMA).first()._rescued_data)
    assert sorted(json.loads(rescued["payload.y"])) == [1, 2]


def test_objects_in_arrays_lose_nothing(spark):
    """An array is typed if all its objects fit, else rescued whole."""
    schema = T.StructType.fromDDL("items array<struct<a: bigint, b: array<struct<c: string>>>>")
    fit = ['[{"a":1,"b":[{"c":"x"}]},{"a":null},null,{}]', '[]']
    misfit = ['[{"a":1},{"a":1.75}]', '[{"a":"x"}]', '[{"a":1,"new":2}]', '[{"A":1}]', '[{"b":[{"c":"x","d":1}]}]', '[3]']
    df = spark.createDataFrame([(i, f'{{"items":{x}}}') for i, x in enumerate(fit + misfit)], "n int, line string")
    rows = {r.n: r for r in conform_json(df, schema).collect()}
    assert rows[0]["items"] == [(1, [("x",)]), (None, None), None, (None, None)] and rows[1]["items"] == []
    assert rows[0]._rescued_data is None and rows[1]._rescued_data is None
    for i, x in enumerate(misfit, len(fit)):
        assert rows[i]["items"] is None and json.loads(json.loads(rows[i]._rescued_data)["items"]) == json.loads(x), x


def test_lines_that_fit_are_cast_at_once_to_the_same_values(spark):
    typed = Conform(T._parse_datatype_string(
        "struct<a:string,n:double,o:struct<t:timestamp,i:bigint>,l:array<bigint>,t:timestamp>"))
    fitting = ['{"a":"x","n":1,"o":{"t":"2024-01-01T00:00:00Z","i":3},"l":[1,null]}', '{"n":1.5,"o":{},"t":null}', "{}",
               '{"l":[],"t":"2024-01-01 10:00:00+02:00","o":null}']
    # The same fields beside an unknown one are read one by one.
    other = [line[:-1] + ("," if len(line) > 2 else "") + '"unknown":1}' for line in fitting]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(fitting, other))], "i int, a string, b string")
    shapes = rows.select(F.schema_of_variant(F.parse_json("a")).rlike(typed.whole.shape).alias("a"),
                         F.schema_of_variant(F.parse_json("b")).rlike(typed.whole.shape).alias("b")).collect()
    assert {tuple(r) for r in shapes} == {(True, False)}
    at_once, by_field = (typed(rows.select("i", F.col(c).alias("line"))).orderBy("i").drop("line").collect() for c in "ab")
    assert [r[:-1] for r in at_once] == [r[:-1] for r in by_field]
    assert {r[-1] for r in at_once} == {None} and {r[-1] for r in by_field} == {'{"unknown":"1"}'}


def test_rows_are_not_copied_for_each_level_of_the_schema(spark):
    lines = spark.createDataFrame([('{"a":{"b":{"c":1}}}',)], "line string")

    def projections(schema: str) -> int:
        df = conform_json(lines, T._parse_datatype_string(schema))
        return df._jdf.queryExecution().optimizedPlan().toString().count("Project [")

    assert projections("a struct<b:struct<c:bigint>>") == projections("a bigint")


def test_text_after_an_object_gives_no_fields(spark):
    # Broken lines made up for the test.
    lines = [('{"a":1}',), ('{"b":1},"w":{"c":1}',), ('{"d":1}} {"e":1}',), ('{"f":1},"h":5} x',), ('{"g":[{"i":1}]},"w":2',)]
    assert {r.path for r in schema_ops.path_kinds(spark.createDataFrame(lines, "line string")).collect()} == {"a"}
