"""Promoting rescued fields gives the table that an evolving schema would have given."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import conform_json, rescued_paths
from eventlake.plans.promote import promote_rescued, promote_rescued_fields
from eventlake.plans import bronze

HINTS = {"ts": T.TimestampType(), "payload.y": T.LongType()}
# Lines made up for the test, by load.
LINES = [(1, '{"event_id":"a","payload":{"value":1,"x":"text"}}'), (1, '{"event_id":"b","late":null}'),
         (2, '{"event_id":"c","late":1,"payload":{"y":5,"deep":{"n":1}},"ts":"2024-01-01"}'), (2, "not json"), (2, "[1]"),
         (3, '{"event_id":"d","late":"text","payload":{"y":"5","deep":{"n":2,"m":3}},"ts":"never"}'),
         (3, '{"event_id":"e","payload":"text","LATE":2,"list":[{"q":1},{"q":null}]}'), (3, '{"event_id":"e","payload":{}}'),
         (4, '{"id":"f","list":[{"q":"x"}],"say \\"so\\"":"a \\"quoted\\" \\u00e9","tags":[]}'), (4, '{"id":"f","tags":["t"],"flag":true}')]


def shown(df):
    data = df.select(*[c for c in sorted(df.columns) if c not in ("_rescued_data", "_metadata")], rescued_paths(F.col("_rescued_data")).alias("p"))
    return Counter(map(str, data.collect()))


def test_equals_an_evolving_schema(spark):
    lines = spark.createDataFrame(LINES * 2, "run int, line string").select(
        "line", "run", F.timestamp_seconds("run").alias("ingested_at"), F.lit("f").alias("source_file"))
    evolved = conform_json(lines, bronze.evolved_schema(lines.withColumns(
        {"run_id": F.col("run").cast("long"), "landed_at": F.col("ingested_at"), "file_id": F.lit(1), "line_number": F.lit(1)}), HINTS))
    frozen = conform_json(lines, bronze.LANDING_SCHEMA).select(*bronze.LANDING_SCHEMA.names, "_rescued_data", "source_file", "ingested_at")
    widened = promote_rescued(frozen, HINTS)
    assert {"late", "list", "tags", "flag", "ts"} < set(widened.columns) and widened.schema["payload"].dataType.names[3:] == ["y", "deep"]
    assert shown(widened) == shown(evolved.drop("line", "run"))


def test_nothing_rescued(spark):
    rows = conform_json(spark.createDataFrame([('{"event_id":"a"}',)], "line string"), bronze.LANDING_SCHEMA).withColumn(
        "ingested_at", F.current_timestamp()).drop("line")
    assert promote_rescued(rows, {}).drop("ingested_at").collect() == rows.drop("ingested_at").collect()
    assert promote_rescued(rows.limit(0), HINTS).isEmpty()


def test_whole_table(spark, small_dir):
    assert shown(promote_rescued_fields(spark, small_dir)) == shown(bronze.bronze_events(spark, small_dir))
