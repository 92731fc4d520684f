"""Jobs without exact reference SQL, checked through their determined parts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.plans import bronze, quarantine, raw_reports
from tests.compare import duck, norm


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def _rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_frozen_bronze_matches_explicit_read_of_read_files(spark, small_dir):
    frozen = bronze.bronze_events_frozen_schema(spark, small_dir)
    explicit = bronze.ingest_json_lines(spark, small_dir)
    read = frozen.select("source_file").distinct()
    cols = ["event_id", "id", "payload", "source_file"]
    assert _rows(frozen, cols) == _rows(explicit.join(read, "source_file"), cols)


def test_evolving_bronze_keeps_frozen_columns_and_adds_hinted(spark, small_dir):
    evolving = bronze.bronze_events(spark, small_dir)
    frozen = bronze.bronze_events_frozen_schema(spark, small_dir)
    assert evolving.count() == frozen.count()
    for c in ["event_id", "id", "payload", "region", "ts", "tags", "_rescued_data", "source_file", "ingested_at"]:
        assert c in evolving.columns
    assert [f.name for f in evolving.schema["payload"].dataType.fields][:3] == ["source", "value", "x"]
    # Nothing rescued in the evolving table is a field that became a column.
    keys = evolving.where(F.col("_rescued_data").isNotNull()).select(
        F.explode(F.json_object_keys("_rescued_data")).alias("k")).distinct().collect()
    top = set(evolving.columns)
    for r in keys:
        assert r.k not in top or r.k in {"event_id", "id", "payload", "region", "ts", "tags"}


def test_first_seen_clean_layer(spark, small_dir, con):
    got = raw_reports.silver_events_skip_keyless(spark, small_dir).collect()
    want = dict(con.sql("SELECT coalesce(event_id, id), min(ingested_at) FROM raw_events "
                        "WHERE coalesce(event_id, id) IS NOT NULL GROUP BY 1").fetchall())
    assert {r.event_id: norm(r.processed_at) for r in got} == {k: norm(v) for k, v in want.items()}
    candidates = set(con.sql("SELECT coalesce(event_id, id), ingested_at, to_json(payload), _metadata.file_path "
                             "FROM raw_events").fetchall())
    by_key = {}
    for k, t, p, f in candidates:
        by_key.setdefault((k, norm(t)), set()).add((p, f))
    for r in got[:500]:
        p = None if r.payload is None else r.payload.asDict()
        options = by_key[(r.event_id, norm(r.processed_at))]
        assert any((f == r.source_file) for _, f in options)
        assert p is None or any(o is not None for o, _ in options)


def test_latest_and_first_seen_picks(spark, small_dir, con):
    first = {r.event_id: norm(r.ingested_at) for r in raw_reports.dedup_first_seen(spark, small_dir).collect()}
    assert first == {k: norm(v) for k, v in con.sql(
        "SELECT event_id, min(ingested_at) FROM raw_events WHERE event_id IS NOT NULL GROUP BY 1").fetchall()}
    latest = {r.event_key: (norm(r.ts), norm(r.ingested_at)) for r in raw_reports.dedup_latest(spark, small_dir).collect()}
    want = con.sql("""SELECT k, arg_max(ts, (ts IS NOT NULL, ts, ingested_at)),
                             arg_max(ingested_at, (ts IS NOT NULL, ts, ingested_at))
                      FROM (SELECT coalesce(event_id, id) k, ts, ingested_at FROM raw_events) WHERE k IS NOT NULL
                      GROUP BY k""").fetchall()
    assert latest == {k: (norm(t), norm(i)) for k, t, i in want}
    upsert = {r.event_id: norm(r.processed_at) for r in raw_reports.merge_latest_upsert(spark, small_dir).collect()}
    assert upsert == {k: norm(v) for k, v in con.sql(
        "SELECT coalesce(event_id, id), max(ingested_at) FROM raw_events "
        "WHERE coalesce(event_id, id) IS NOT NULL GROUP BY 1").fetchall()}


def test_quarantine_and_rule_metrics_account_for_every_row(spark, small_dir):
    b = bronze.bronze_events(spark, small_dir)
    q = quarantine.bronze_quarantine_split(spark, small_dir)
    assert q.count() == b.where(F.col("_rescued_data").isNotNull()).count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"unparseable", "misfit"}
    m = bronze.bronze_valid_json_metrics(spark, small_dir).agg(F.sum("rows"), F.sum("passed")).first()
    assert m[0] == b.count() and m[1] == b.where(F.col("_rescued_data").isNull()).count()
    s = bronze.rescue_summary_by_path(spark, small_dir).agg(F.sum("rows")).first()[0]
    assert s == b.where(F.col("_rescued_data").isNotNull()).select(
        F.explode(F.json_object_keys("_rescued_data"))).count()


def test_silver_partitioned_reads_prune_folders(spark, small_dir):
    df = raw_reports.silver_partitioned_by_date(spark, small_dir)
    day = df.select("event_date").first().event_date
    plan = df.where(F.col("event_date") == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert df.count() == raw_reports.silver_events_skip_keyless(spark, small_dir).count()


def test_strict_clean_layer_keeps_loads_before_first_keyless(spark, small_dir, con):
    got = {r.event_id: norm(r.processed_at) for r in raw_reports.silver_events(spark, small_dir).collect()}
    want = con.sql("""
        WITH stop AS (SELECT min(ingested_at) AS t FROM raw_events WHERE coalesce(event_id, id) IS NULL)
        SELECT coalesce(event_id, id), min(ingested_at) FROM raw_events, stop
        WHERE coalesce(event_id, id) IS NOT NULL AND (stop.t IS NULL OR ingested_at < stop.t) GROUP BY 1""").fetchall()
    assert got == {k: norm(v) for k, v in want}
