"""Withdrawing a load leaves the tables that the other loads alone would give."""
from eventlake.plans.withdrawal import withdraw_loaded_batch
from eventlake.sources.tables import raw_events
from tests.compare import duck, norm


def _times(df):
    return {r.event_id: norm(r.processed_at) for r in df.select("event_id", "processed_at").collect()}


def test_worst_load_is_withdrawn(spark, small_dir):
    want = duck(small_dir).sql("""
        WITH worst AS (SELECT ingested_at FROM raw_events GROUP BY 1
                       ORDER BY count(_rescued_data) DESC, ingested_at LIMIT 1)
        SELECT coalesce(event_id, id), min(ingested_at) FROM raw_events
        WHERE ingested_at <> (FROM worst) AND coalesce(event_id, id) IS NOT NULL GROUP BY 1""").fetchall()
    got = withdraw_loaded_batch(spark, small_dir)
    assert got.columns == ["event_id", "payload", "source_file", "processed_at"]
    assert got.count() == len(want) and _times(got) == {k: norm(t) for k, t in want}
