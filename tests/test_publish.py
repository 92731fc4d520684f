"""The refreshed tables can be found and read by name."""

import tempfile

import pytest

from eventlake.plans import publish as publishing
from eventlake.plans.medallion import Medallion
from eventlake.plans.publish import medallion_published_tables, publish, published_tables
from tests.compare import duck
from tests.test_medallion import HINTS, T0, H, _landing, _runs


def test_tables_are_published_with_comment_and_tag(spark, small_dir):
    rows = {r.table_name: r for r in medallion_published_tables(spark, small_dir, "published_test").collect()}
    lines = duck(small_dir).sql("""
        WITH read AS (SELECT arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at
                      FROM landing_files WHERE landing_root = 'events' GROUP BY file_path)
        SELECT count(*) FROM landing_lines JOIN read USING (file_id)
        WHERE NOT regexp_full_match(line, '\\s*') AND landed_at < (SELECT max(started_at) FROM refresh_runs)""")
    assert {n: r.quality for n, r in rows.items()} == {
        "bronze_events": "bronze", "silver_events": "silver", "gold_daily_event_counts": "gold"}
    assert rows["silver_events"].comment == "Cleaned and validated events"
    assert rows["bronze_events"].row_count == lines.fetchall()[0][0]
    raw, clean = spark.table("published_test.bronze_events"), spark.table("published_test.silver_events")
    keys = raw.selectExpr("coalesce(event_id, id) AS k").where("k IS NOT NULL").distinct().count()
    assert clean.count() == rows["silver_events"].row_count == keys
    assert raw.where("payload.y IS NOT NULL").count() > 0
    days = spark.table("published_test.gold_daily_event_counts")
    assert days.agg({"event_count": "sum"}).first()[0] == keys


ODD_NAMES = [(1, "file:///l/events/a.jsonl", T0 + H, ['{"event_id":"a","payload":{"value":1}}']),
             (2, "file:///l/events/b.jsonl", T0 + 5 * H, ['{"event_id":"b","user-agent":"x","payload":{"user-agent":"y","a`b":1}}'])]


def test_odd_field_names_and_a_failed_try(spark, monkeypatch):
    """Until all new tables are there, the names show the old ones."""
    m = Medallion(spark, tempfile.mkdtemp(), _landing(spark, ODD_NAMES), HINTS)
    m.refresh(_runs(spark, 1))
    publish(m, "odd_names")
    m.refresh(_runs(spark, 2))
    monkeypatch.setattr(publishing, "PUBLISHED", [*publishing.PUBLISHED, ("no such layer", "x", "")])
    with pytest.raises(KeyError):
        publish(m, "odd_names")
    monkeypatch.undo()
    assert [r.row_count for r in published_tables(spark, "odd_names").collect()] == [1, 1, 1]
    publish(m, "odd_names")
    assert [r.row_count for r in published_tables(spark, "odd_names").collect()] == [2, 2, 1]
    row = spark.table("odd_names.bronze_events").where("event_id = 'b'").first()
    assert row["user-agent"] == "x" and row.payload["user-agent"] == "y" and row.payload["a`b"] == 1


def test_tables_of_others_stay(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken")
    spark.sql(f"CREATE TABLE taken.silver_events (a INT) USING parquet LOCATION '{tempfile.mkdtemp()}'")
    m = Medallion(spark, tempfile.mkdtemp(), _landing(spark, ODD_NAMES), HINTS)
    m.refresh(_runs(spark, 1))
    with pytest.raises(ValueError, match="not published here"):
        publish(m, "taken")
    assert spark.table("taken.silver_events").columns == ["a"]
