"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut at two random places into prefix, middle and suffix, and the middle
moves to the end, behind marks that tell the parts apart.  Cuts fall between units:
runs of ASCII letters and single other characters, or plain characters.

Texts are cut as UTF-8 bytes, while units and lengths count characters.  A sparse
index converts between the two: it lists only the characters of several bytes with
the bytes that they have in excess, so ASCII text costs nothing and is converted by
plain arithmetic.

Null texts count as empty.  Empty texts and texts that hold a mark stay as they are,
as does a random share of all others.  The draws depend on the id alone, so repeated
rows are cut alike; a null id counts as an empty one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Shares of documents, in percent: those that stay plain, and those of the others whose suffix comes first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.binary())])


class ExceptionIndex:
    """Places of a UTF-8 text in characters and in bytes, by its characters of several bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # first bytes of such characters
        first = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: int) -> int:
        return int(characters + self.excess[np.searchsorted(self.characters, characters)])

    def to_characters(self, at: int) -> int:
        return int(at - self.excess[np.searchsorted(self.bytes, at)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Byte places where a run of ASCII letters or another character begins."""
    letter = ((data | 0x20) - np.uint8(97)) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def cut_places(data: np.ndarray, draws: tuple[int, ...], words: bool) -> tuple[int, list[int], list[int]]:
    """Number of units, and where prefix and middle end: in bytes and in characters."""
    index = ExceptionIndex(data)
    if words:
        starts = unit_starts(data)
        n = len(starts)
        cuts = [int(starts[k]) if k < n else len(data) for k in sorted(d % (n + 1) for d in draws[:2])]
        return n, cuts, [index.to_characters(c) for c in cuts]
    n = index.to_characters(len(data))
    places = sorted(d % (n + 1) for d in draws[:2])
    return n, [index.to_bytes(p) for p in places], places


def fill_in_middle(docs: DataFrame, seed: int = 1, words: bool = True) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its ``form`` and rearranged ``output``, and lengths of the parts.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, with null lengths.  ``n`` counts the units of the text.  With ``words``
    no run of ASCII letters is cut; without, any character may follow a cut.
    """
    marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def rearrange(doc: int | None, text: bytes) -> tuple:
        draws = struct.unpack(">4I", sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()[:16])
        n, (a, b), (prefix, both) = cut_places(np.frombuffer(text, np.uint8), draws, words)
        if not text or any(m in text for m in marks) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
            return doc, n, "plain", None, None, text
        p, s, m = marks
        if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
            form, parts = "spm", (s, text[b:], p, text[:a], m, text[a:b])
        else:
            form, parts = "psm", (p, text[:a], s, text[b:], m, text[a:b])
        return doc, n, form, prefix, both - prefix, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary())
            rows = [rearrange(doc, text.as_py() or b"") for doc, text in zip(b.column(0).to_pylist(), texts)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _COLUMNS)
    return out.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    part = lambda mark, end: F.substring_index(F.substring_index(output, mark, -1), end, 1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), F.substring_index(output, MIDDLE, -1), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), F.substring_index(output, MIDDLE, -1), part(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """How each document was cut, with checksums of its output and of the text restored from that."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
