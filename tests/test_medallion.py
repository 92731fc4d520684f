"""The incremental refresh on a small landing zone built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T
from eventlake.plans.medallion import BrokenRulesError, Medallion
from eventlake.sources.landing import Landing, from_folder

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
H = dt.timedelta(hours=1)
HINTS = {"event_id": T.StringType(), "id": T.StringType(), "payload.value": T.LongType()}


def _landing(spark, files):
    """files: list of (file_id, path, landed_at, [lines]) - event lines made up for the test."""
    frows = [(fid, path, "events", "lf", 1, landed, landed) for fid, path, landed, _ in files]
    lrows = [(fid, i + 1, line) for fid, _, _, lines in files for i, line in enumerate(lines)]
    f = spark.createDataFrame(frows, "file_id long, file_path string, landing_root string, line_ending string, "
                                     "file_size long, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(lrows, "file_id long, line_number int, line string")
    return Landing(f, lines)


def _runs(spark, n):
    return spark.createDataFrame([(i + 1, T0 + (i + 1) * 4 * H, "schedule") for i in range(n)],
                                 "run_id long, started_at timestamp, trigger string")


FILES = [
    (1, "file:///l/events/a.jsonl", T0 + H, ['{"event_id":"a","payload":{"value":1}}', '', '{"id":"b"}']),
    (2, "file:///l/events/sub%20dir/b.jsonl", T0 + 5 * H,
     ['{"event_id":"a","payload":{"value":2}}', '{"event_id":"c","region":"eu","payload":{"value":3,"y":1}}']),
    (3, "file:///l/events/a.jsonl", T0 + 6 * H, ['{"event_id":"z"}']),
    (4, "file:///l/events/c.jsonl", T0 + 9 * H, ['{"event_id":"d","payload":"text"}', 'not json']),
]


def test_refresh_resume_and_noop(spark):
    landing = _landing(spark, FILES)
    runs = _runs(spark, 3)
    one_pass = Medallion(spark, tempfile.mkdtemp(), landing, HINTS)
    one_pass.refresh(runs)
    root = tempfile.mkdtemp()
    Medallion(spark, root, landing, HINTS).refresh(runs.where("run_id <= 1"))
    resumed = Medallion(spark, root, landing, HINTS)
    resumed.refresh(runs)
    assert resumed.refresh(runs).batch_id is None
    for name in ("bronze", "silver", "gold"):
        a = sorted(map(str, one_pass.table(name).collect()))
        b = sorted(map(str, resumed.table(name).collect()))
        assert a == b, name
    silver = {r.event_id: r for r in resumed.table("silver").collect()}
    # First delivery wins; the rewritten path a.jsonl (file 3) is never read.
    assert set(silver) == {"a", "b", "c", "d"}
    assert silver["a"].payload.value == 1 and silver["a"].processed_at == T0 + 4 * H
    assert silver["c"].processed_at == T0 + 8 * H and "sub%20dir" in silver["c"].source_file
    bronze = resumed.table("bronze")
    assert bronze.count() == 6
    assert "region" in bronze.columns
    assert bronze.where("event_id = 'd'").first()._rescued_data is not None


def test_strict_mode_fails_on_keyless(spark):
    landing = _landing(spark, [(1, "file:///l/events/x.jsonl", T0 + H, ['{"payload":{"value":1}}'])])
    m = Medallion(spark, tempfile.mkdtemp(), landing, HINTS, on_fail="stop")
    with pytest.raises(BrokenRulesError):
        m.refresh(_runs(spark, 1))
    assert m.table("silver").count() == 0


def test_strict_mode_keeps_the_runs_before_a_keyless_row(spark):
    files = [(1, "file:///l/events/x.jsonl", T0 + H, ['{"event_id":"a"}']),
             (2, "file:///l/events/y.jsonl", T0 + 5 * H, ['{"event_id":"b"}', '{"payload":{"value":1}}'])]
    m = Medallion(spark, tempfile.mkdtemp(), _landing(spark, files), HINTS, on_fail="stop")
    for _ in range(2):
        with pytest.raises(BrokenRulesError):
            m.refresh(_runs(spark, 3))
        assert [r.event_id for r in m.table("silver").collect()] == ["a"] == [r.event_id for r in m.table("bronze").collect()]


def test_empty_landing_creates_tables(spark):
    m = Medallion(spark, tempfile.mkdtemp(), _landing(spark, FILES[:0] or [(0, "p", T0 + 100 * H, [])]), HINTS)
    m.refresh(_runs(spark, 1))
    assert m.table("gold").columns == ["event_date", "event_count", "unique_events"]
    assert m.table("gold").count() == 0
    assert m.table("silver").columns == ["event_id", "payload", "source_file", "processed_at"]


def test_from_folder_reads_subfolders(spark, tmp_path):
    sub = tmp_path / "sub dir"
    sub.mkdir()
    (sub / "x.jsonl").write_text('{"event_id":"a"}\r\n\r\n{"event_id":"b"}\r\n')
    landing = from_folder(spark, str(tmp_path))
    lines = sorted((r.line_number, r.line) for r in landing.lines.collect())
    assert lines == [(1, '{"event_id":"a"}'), (2, ""), (3, '{"event_id":"b"}')]
    f = landing.files.first()
    assert "sub%20dir" in f.file_path and f.line_ending == "crlf"
BAD = [(1, "file:///l/events/x.jsonl", T0 + H, ['{"event_id":"a","payload":{"value":1}}']),
       (2, "file:///l/events/y.jsonl", T0 + 5 * H, [
           '{"event_id":"b","payload":{"value":-5}}', '{"id":"long key","payload":{"value":1}}', '{"event_id":"c","payload":{"value":2}}',
           '{"payload":{"value":3}}', '{"event_id":"d"}']),
       (3, "file:///l/events/z.jsonl", T0 + 9 * H, ['{"event_id":"b","payload":{"value":5}}'])]


def test_compaction_leaves_all_tables_as_they_are(spark):
    m = Medallion(spark, tempfile.mkdtemp(), _landing(spark, FILES), HINTS)
    for n in (1, 2, 3):
        m.refresh(_runs(spark, n))
    tables = lambda: [sorted(map(str, m.table(t).collect())) for t in ("bronze", "silver", "gold")]
    before = tables()
    for t in ("bronze", "silver", "gold"):
        m.compact(t)
    assert tables() == before and len(m.state()["bronze"]) == len(m.state()["silver"]) == 1
