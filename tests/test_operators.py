"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventlake.operators import sketches
from eventlake.operators.components import connected_components
from eventlake.operators.dedup import first_per_key, last_per_key
from eventlake.operators.windows import activity_sessions
from eventlake.plans import raw_reports

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def _raw(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, id string, payload struct<source:string,value:bigint,x:bigint>, "
              "ts timestamp, ingested_at timestamp")


def test_first_and_last_per_key(spark):
    rows = [("a", None, ("s", 1, 1), None, T0), ("a", None, ("s", 2, 1), T0, T0 + dt.timedelta(hours=1)),
            (None, "a", ("s", 3, 1), None, T0 + dt.timedelta(hours=2)), (None, None, None, None, T0),
            ("b", None, None, T0 + dt.timedelta(days=1), T0), ("b", None, ("t", 9, 9), T0, T0 + dt.timedelta(hours=5))]
    raw = _raw(spark, rows).withColumn("k", F.coalesce("event_id", "id"))
    first = {r.k: r.payload for r in first_per_key(raw, "k", ["ingested_at"], ["payload"]).collect()}
    assert first["a"].value == 1 and set(first) == {"a", "b"}
    last = {r.k: r for r in last_per_key(raw, "k", ["ts", "ingested_at"], ["payload"]).collect()}
    # A null event time is older than any time; greater ts wins over a later load.
    assert last["a"].payload.value == 2
    assert last["b"].payload is None


def test_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("x", "y"), ("y", "z"), ("z", "w")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "w": "w", "x": "w", "y": "w", "z": "w"}


def test_sessions_match_sequential_rule(spark):
    times = [0, 10, 39, 70, 100, 100, 131, 300]
    rows = [("s", T0 + dt.timedelta(minutes=m)) for m in times] + [("t", T0)]
    df = spark.createDataFrame(rows, "source string, ts timestamp")
    got = sorted((r.source, r.session_start, r.deliveries) for r in activity_sessions(df, "source", "ts", 30).collect())
    want, start, last, n = [], None, None, 0
    for m in times:
        t = T0 + dt.timedelta(minutes=m)
        if last is not None and t >= last + dt.timedelta(minutes=30):
            want.append(("s", start, n))
            start, n = None, 0
        start = start or t
        last = t if last is None or t > last else last
        n += 1
    want.append(("s", start, n))
    want.append(("t", T0, 1))
    assert got == sorted(want)


def test_heavy_hitters_bounds(spark):
    keys = ["hot"] * 3000 + ["warm"] * 40 + [f"k{i}" for i in range(20000)] + ["cold"] * 5
    df = spark.createDataFrame([(k,) for k in keys], "event_key string").repartition(8)
    got = {r.event_key: r.est_deliveries for r in
           sketches.heavy_hitters(df, "event_key", 0.001, 0.0005).collect()}
    n, true = len(keys), Counter(keys)
    assert "hot" in got and "warm" in got
    for k, est in got.items():
        assert true[k] >= 0.0005 * n and abs(est - true[k]) <= 0.0005 * n


def test_approx_within_stated_error(spark, small_dir):
    exact = {r.event_date: r.unique_events for r in raw_reports.daily_unique_events(spark, small_dir).collect()}
    approx = {r.event_date: r.approx_unique_events for r in
              raw_reports.approx_daily_unique_keys(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for d, e in exact.items():
        assert abs(approx[d] - e) <= 0.05 * e
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    vals = {}
    for r in raw.select(F.col("payload.source").alias("s"), F.col("payload.value").alias("v")).collect():
        if r.v is not None:
            vals.setdefault(r.s, []).append(r.v)
    for r in raw_reports.approx_value_quantiles_by_source(spark, small_dir).collect():
        xs = sorted(vals[r.source])
        n = len(xs)
        assert r.value_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * n and sum(x <= v for x in xs) >= (q - 0.01) * n
