"""What each quality filter removes, alone and together with others, in any order of application.

The texts are read once, by a finite-state machine over their UTF-8 bytes.  A table
gives the class of each byte, and the machine's state is the class of the byte before,
so one table of transitions counts words, capitals, characters and symbols at once.
The spans of the words go into a hash table, where equal hashes are confirmed byte by
byte; its size is the number of different words.

A document is then no more than the set of filters that it fails, and the outcome of
every order of filters follows from how many documents fail each set.

Null texts count as empty.  Of equal texts the one with the smallest id passes the
filter for copies, and a null id counts as greater than all others; rows that share the
smallest id all pass.  A null source counts as the empty one.  Documents without labels
are neither good nor toxic; of repeated labels one is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.text import WHITE_SPACE
from eventlake.session import stored

# The filters in their usual order: a name, and when a document fails it.  The last one is judged over the whole table.
FILTERS = {
    "A": "words < 200",
    "B": "100 * different_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "symbols > 0",
    "E": "copy",
}
SYMBOLS = b"#$%&*|"

# Classes of bytes.  A character is counted at its first byte.
SPACE, CAPITAL, SYMBOL, OTHER, FURTHER = range(5)


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[list(WHITE_SPACE)] = SPACE
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(SYMBOLS)] = SYMBOL
    table[0x80:0xC0] = FURTHER
    return table


CLASS_OF = _classes()


class WordTable:
    """An open hash table of the different words of a text, given by their spans.

    Words are compared in chunks of eight bytes.  All words look for a slot at the same
    time: those that meet an equal word are done, those that meet another one go on.
    """

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray):
        self.lengths = ends - starts
        self.sizes = (self.lengths + 7) // 8
        self.firsts = np.cumsum(self.sizes) - self.sizes
        step = 8 * (np.arange(self.sizes.sum()) - np.repeat(self.firsts, self.sizes))
        # Every place of the text read as eight bytes, with those after the word's end cut off.
        eights = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
        cut = 8 * np.maximum(0, 8 - (np.repeat(self.lengths, self.sizes) - step))
        self.chunks = (eights[np.repeat(starts, self.sizes) + step] << cut.astype(np.uint64)) >> cut.astype(np.uint64)
        mixed = (self.chunks ^ (step.astype(np.uint64) << np.uint64(40))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.hashes = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), self.firsts) if len(starts) else mixed
        self.slots = np.full(2 << len(starts).bit_length(), -1)
        self.insert()

    def insert(self) -> None:
        words, last = np.arange(len(self.lengths)), len(self.slots) - 1
        places = (self.hashes & np.uint64(last)).astype(np.int64)
        while len(words):
            free = self.slots[places] < 0
            self.slots[places[free]] = words[free]
            other = ~self.equal(words, self.slots[places])
            words, places = words[other], (places[other] + 1) & last

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` have the same bytes, pair by pair."""
        same = (self.lengths[a] == self.lengths[b]) & (self.hashes[a] == self.hashes[b])
        check = np.flatnonzero(same & (a != b))
        if len(check):
            sizes = self.sizes[a[check]]
            begins = np.cumsum(sizes) - sizes
            step = np.arange(sizes.sum()) - np.repeat(begins, sizes)
            chunks = [self.chunks[np.repeat(self.firsts[w[check]], sizes) + step] for w in (a, b)]
            same[check] = np.logical_and.reduceat(chunks[0] == chunks[1], begins)
        return same

    def __len__(self) -> int:
        return int((self.slots >= 0).sum())


def read_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals, characters and symbols of a text."""
    codes = np.zeros(len(text) + 2, np.uint8)  # white space around the text ends its words
    CLASS_OF.take(np.frombuffer(text, np.uint8), out=codes[1:-1])
    seen = np.bincount(codes[1:-1], minlength=5)
    edges = np.flatnonzero((codes[1:] == SPACE) != (codes[:-1] == SPACE))
    starts, ends = edges[::2], edges[1::2]
    return (len(starts), len(WordTable(text, starts, ends)), int(seen[CAPITAL]), len(text) - int(seen[FURTHER]),
            int(seen[SYMBOL]))


_COUNTS = ("words", "different_words", "capitals", "characters", "symbols")


def text_counts(docs: DataFrame, part: str = "source") -> DataFrame:
    """Per row its id, its ``part``, the counts of its text, and ``text_key``, which equal texts share."""
    fields = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("text_key", pa.string()),
                        *((c, pa.int64()) for c in _COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [read_text(t.as_py()) for t in b.column(3).cast(pa.binary())]
            if rows:
                yield pa.RecordBatch.from_arrays([*b.columns[:3], *map(pa.array, zip(*rows))], schema=fields)

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
                       F.sha2(text, 256).alias("text_key"), text.alias("text")).mapInArrow(
        run, "doc_id long, part string, text_key string, " + ", ".join(f"{c} long" for c in _COUNTS))


def failed_sets(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, part: str = "source") -> DataFrame:
    """How many documents of each part fail exactly a set of filters: ``part``, ``failed``, ``n``, ``good``, ``toxic``.

    ``failed`` has a bit for each filter.  Conditions may use the counts of
    :func:`text_counts` and ``copy``: the text equals that of a document with a smaller id.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    bits = lambda copy: reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(filters.values())]).alias(copy)
    # The sets are computed for either case, as the smallest id of each text is only found below.
    read = text_counts(docs, part).withColumn("copy", F.lit(False)).select("*", bits("first")).withColumn(
        "copy", F.lit(True)).select("doc_id", "part", "text_key", "first", bits("later"))
    read = stored(read.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "filter-audit")
    # All rows count as copies; then the first of each text are taken back.  Spark keeps only those before it shuffles.
    rank = F.rank().over(Window.partitionBy("text_key").orderBy(F.col("doc_id").asc_nulls_last()))
    firsts = read.withColumn("rank", rank).where("rank = 1").select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("first").alias("failed"), F.lit(1).alias("n")),
        F.struct(F.col("later").alias("failed"), F.lit(-1).alias("n")))).alias("e")).select("part", "e.failed", "e.n", "good", "toxic")
    return (read.select("part", F.col("later").alias("failed"), F.lit(1).alias("n"), "good", "toxic").unionByName(firsts)
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                           F.sum(F.col("n") * F.col("toxic")).alias("toxic")).where("n > 0"))


def audit_orders(sets: DataFrame, names: list[str]) -> DataFrame:
    """For each part, each order of the filters and each step: what the step's filter does there.

    ``kept`` documents remain after the step; ``removed`` ones go here, of which
    ``good_lost`` and ``toxic_lost`` have that label; ``redundant`` ones fail the filter
    but went earlier.  ``unique_fails`` fail no other filter.  ``shapley`` sums what the
    filter removes over all orders.
    """
    k = len(names)
    steps = [("".join(names[i] for i in order), at + 1, 1 << f, sum(1 << g for g in order[:at]))
             for order in permutations(range(k)) for at, f in enumerate(order)]
    # What a step does depends only on its filter and on which ones came before.
    cases = F.explode(F.array(*[F.struct(F.lit(f).alias("own"), F.lit(b).alias("before"))
                                for f, b in sorted({s[2:] for s in steps})]))
    failed, own, before = F.col("failed"), F.col("case.own"), F.col("case.before")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    total = lambda when, what, name: F.sum(F.when(when, what).otherwise(0)).cast("long").alias(name)
    # Each filter that a document fails is the first of them in an equal share of all orders.
    share = F.col("n") * F.try_divide(F.lit(math.factorial(k)), F.bit_count(failed)).cast("long")
    per_case = sets.withColumn("case", cases).groupBy("part", "case").agg(
        total(~fails & ~gone, F.col("n"), "kept"), total(fails & ~gone, F.col("n"), "removed"),
        total(fails & gone, F.col("n"), "redundant"), total(failed == own, F.col("n"), "unique_fails"),
        total(fails & ~gone, F.col("good"), "good_lost"), total(fails & ~gone, F.col("toxic"), "toxic_lost"),
        total(fails, share, "shapley"))
    orders = sets.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return per_case.select("part", "case.own", "case.before", *per_case.columns[2:]).join(orders, ["own", "before"]).select(
        "part", "filter_order", "step", *per_case.columns[2:])


def filter_audit_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``FILTERS`` in all orders, for each source."""
    return audit_orders(failed_sets(docs, labels), list(FILTERS))
