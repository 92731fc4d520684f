"""Dated list entries against a plain replay of all events before each capture."""

import random
from datetime import datetime, timedelta

from eventlake.llm.url_lists import judge_captures


def test_replay(spark):
    rng, start = random.Random(5), datetime(2026, 1, 1)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "x.net", "org"]
    when = lambda: start + timedelta(days=rng.randrange(200))
    events = list({(rng.choice(["block", "allow"]), rng.choice(hosts), when()): rng.choice(["add", "remove"]) for _ in range(60)}.items())
    events = [(*k, a) for k, a in events]
    urls = ["http://A.org/x", "https://u:p@c.b.a.org:80/?q", "ftp://b.a.org.", "http://y.x.net#z", "no url", None, "http:///x", "http://z.com"]
    pages = [(i, rng.choice(urls), None if i % 50 == 0 else when()) for i in range(400)]
    odd = [(None, "a.org", start, "add"), ("block", None, start, "add"), ("block", "a.org", None, "add"), events[0]]
    got = judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                         spark.createDataFrame(events + odd, "list string, host string, dated timestamp, action string")).collect()
    assert len(got) == len(pages)
    names = {"http://A.org/x": "a.org", "https://u:p@c.b.a.org:80/?q": "c.b.a.org", "ftp://b.a.org.": "b.a.org", "http://y.x.net#z": "y.x.net",
             "http://z.com": "z.com"}
    for r in got:
        blocked, name = False, names.get(r["url"])
        while name and r["fetched_at"]:
            state = {}
            for kind, host, dated, action in sorted(events, key=lambda e: e[2]):
                if host == name and dated <= r["fetched_at"]:
                    state[kind] = action == "add"
            if any(state.values()):
                blocked = not state.get("allow")
                break
            name = name.partition(".")[2]
        assert r["blocked"] == blocked, r


def test_empty(spark):
    pages = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    events = spark.createDataFrame([], "list string, host string, dated timestamp, action string")
    assert judge_captures(pages, events).count() == 0
    one = spark.createDataFrame([(1, "http://a.org", datetime(2026, 1, 1))], pages.schema)
    assert [r["blocked"] for r in judge_captures(one, events).collect()] == [False]
