"""Fill-in-the-middle, compared with cuts made by a regular expression over characters."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import fill_in_middle as fim


def by_pattern(doc, text):
    """Form, lengths and output of one document, cut over characters."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digits = sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h4 % 100 < 20 else "psm", len(prefix), len(middle), out


ODD = [(None, "no id, <<"), (7, None), (8, ""), (9, "a <S> b"), (10, "<P"), (11, "é"), (12, "\U0001f600" * 50 + "abc" * 9),
       (13, "x" * 200_000 + "ß"), (14, "<S" * 40), (15, "M><M" * 30), (16, "\x00\n\r\t a\x1cb"), (17, "aé中\U0001f600" * 5000)]


def test_cuts_between_characters(spark):
    """Without whole words the draws count characters; the index finds their bytes."""
    text = "aé中\U0001f600b" * 7
    docs = spark.createDataFrame([(i, text) for i in range(300)], "doc_id long, text string")
    rows = fim.fill_in_middle(docs, words=False).withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    assert {r["restored"] for r in rows} == {text} and {r["n"] for r in rows} == {len(text)}
    cut = [r for r in rows if r["form"] != "plain"]
    assert {r["prefix_chars"] for r in cut} > set(range(15))
    for r in cut:
        assert r["output"].endswith("<M>" + text[r["prefix_chars"]:][:r["middle_chars"]])


def test_index_converts_both_ways():
    text = "plain é中 text \U0001f600\U0001f600 end"
    index = fim.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        at = len(text[:i].encode())
        assert index.to_bytes(i) == at and index.to_characters(at) == i
