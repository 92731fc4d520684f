"""The audit of filters, compared with applying every order to every document."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from eventlake.llm import filter_audit as audit

LABELS = "doc_id long, quality int, toxic int"


def by_hand(docs, labels):
    """All orders applied one after another, document by document."""
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    ids = defaultdict(list)
    for r in docs:
        ids[r["text"] or ""].append(r["doc_id"])
    fails = []
    for r in docs:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": any(d is not None and (r["doc_id"] is None or d < r["doc_id"]) for d in ids[text])}
        fails.append((r["source"] or "", r["doc_id"], {f for f, bad in own.items() if bad}))
    rows, removals = {}, defaultdict(int)
    for part in {p for p, _, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(d, f) for p, d, f in fails if p == part]
            for step, own in enumerate(order, 1):
                out = [d for d, f in left if own in f]
                left = [(d, f) for d, f in left if own not in f]
                removals[part, own] += len(out)
                all_failing = sum(own in f for p, _, f in fails if p == part)
                rows[part, "".join(order), step] = [
                    len(left), len(out), all_failing - len(out), sum(f == {own} for p, _, f in fails if p == part),
                    sum(d in good for d in out), sum(d in toxic for d in out)]
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up texts around the filters' limits, with copies, null and repeated ids."""
    rng = random.Random(3)
    def text():
        words = [rng.choice(["a", "é", "W", "w#", "long-word-of-several-chunks", "中文"]) + str(rng.randrange(rng.choice([3, 900])))
                 for _ in range(rng.choice([3, 199, 200, 260]))]
        return rng.choice([" ", "\n", "  "]).join(words)
    texts = [text() for _ in range(60)] + [None, "", "x"]
    rows = [(i, rng.choice(texts), rng.choice(["a", "a", "b", None, ""])) for i in range(200)]
    rows += rows[:20] + [(None, rng.choice(texts), "a") for _ in range(5)] + [(3, texts[0], "b"), (3, texts[0], "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)


def test_reads_texts_like_patterns():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("aabA#| \n\t\x0b\x1c\x85é中\U0001f600") for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert audit.read_text(text.encode()) == (len(words), len(set(words)), text.count("A"), len(text), len(re.findall("[#|]", text)))


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    """With every hash made equal, words are still told apart by their bytes."""
    words = [f"{'same-beginning-' * (i % 3)}{i % 40}" for i in range(200)]
    insert = audit.WordTable.insert

    def collide(table):
        table.hashes = table.hashes * 0
        insert(table)

    monkeypatch.setattr(audit.WordTable, "insert", collide)
    assert audit.read_text(" ".join(words).encode())[:2] == (200, len(set(words)))
