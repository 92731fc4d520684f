"""Rows in quarantine, and repairing them; the lines are made up, with faults on purpose."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json_conform import conform_json
from eventlake.plans import quarantine
from eventlake.plans.bronze import LANDING_SCHEMA

DATA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("extra", T.LongType())])
FITTING = ['{"event_id":"a","payload":{"value":1}}', '{"id":"b"}', '{"event_id":"a","extra":3}']
REPAIRED = {
    '[{"event_id":"a","payload":{"value":2}}]': ("a", 2, None, False),
    '{"Event_ID":"new","PAYLOAD":{"VALUE":"-7"},"extra":"007"}': ("new", -7, 7, True),
    '[{"ID":"new","payload":null}]': ("new", None, None, True),
    '{"payload":{"x":"5"}}': (None, None, None, False),
    '{"event_id":"é \\"quoted\\"","payload":{"value":"12"}}': ('é "quoted"', 12, None, True),
}
KEPT = ['[{"event_id":"a"},{"event_id":"b"}]', '{"event_id":"c","Event_ID":"d"}', '{"event_id":"c","payload":{"value":"1.5"}}', "not json",
        '{"event_id":"c","other":1}', '{"event_id":"c","payload":{"value":"99999999999999999999"}}', '{"event_id":"c","extra":"٣"}', "[]", "[1]",
        '{"EVENT_ID":"c","Event_ID":null}', '{"event_id":"c","extra":" 1"}']


@pytest.fixture(scope="module")
def tables(spark):
    lines = [*FITTING, *REPAIRED, *KEPT]
    rows = spark.createDataFrame([(x, i, "f", i % 2, i, dt.datetime(2024, 1, 1 + i % 2)) for i, x in enumerate(lines)],
                                 "line string, line_number int, source_file string, run_id long, file_id long, ingested_at timestamp")
    return quarantine.split_rows(conform_json(rows, DATA).select(*DATA.names, "_rescued_data", *rows.columns))


def test_every_row_is_in_one_table(tables):
    assert tables.raw.count() == len(FITTING)
    assert sorted(r.line for r in tables.quarantine.collect()) == sorted([*REPAIRED, *KEPT])
    assert {r.reason for r in tables.quarantine.where("line like '[%' or line = 'not json'").collect()} == {"unparseable"}
    assert tables.counts.agg(F.sum("raw_rows"), F.sum("quarantined_rows")).first()[:] == (len(FITTING), len(REPAIRED) + len(KEPT))


def test_repaired_lines_are_loaded_once(tables):
    loaded, after = quarantine.replay_quarantine(tables)
    numbers = {r.line_number: r.line for r in tables.quarantine.collect()}
    assert {numbers[r.line_number]: (r.event_id or r.id, r.payload and r.payload.value, r.extra, r.is_new_event) for r in loaded.collect()} == REPAIRED
    assert sorted(r.line for r in after.quarantine.collect()) == sorted(KEPT)
    assert after.raw.count() == len(FITTING) + len(REPAIRED)
    assert {r.event_id for r in after.clean().collect()} == {"a", "b", "new", 'é "quoted"'}
    assert after.daily().agg(F.sum("event_count")).first()[0] == 4
    again, unchanged = quarantine.replay_quarantine(after)
    assert again.isEmpty() and unchanged.raw.count() == after.raw.count()
