"""Pack tokenised documents into training sequences of one length.

Harmonic packing: a piece of a document belongs to the class k if k such
pieces, but not k + 1, fit into a sequence, and every sequence of that class
takes k pieces.  So a worker fills sequences without knowing the others', in
one pass and with at most one open sequence a class.  Documents may be cut, and
are cut so that pieces nearly reach the largest length of their class: then
hardly any padding is left.

Sequences that stay open at the end of a task are gathered and filled further
by fewer tasks, until one task of bounded size closes the last.

Sequences are numbered in the order of the rows.  A sequence that was filled later
has the place of its earliest piece.

Null and empty texts give the end token alone.  Rows are packed as they come,
so repeated documents are packed repeatedly.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import new_work_dir

CAPACITY = 2048
END_TOKEN = 1
# A piece may stay this share below the largest length of its class before it is cut.
SLACK = 1 / 32
# Pieces that one task gathers when it fills up what others left open.
GATHERED = 250_000

PIECES = T.StructType([T.StructField(n, t) for n, t in (
    ("doc_id", T.LongType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()),
    ("doc_tokens", T.LongType()), ("ids", T.ArrayType(T.IntegerType())),
    ("sequence_id", T.LongType()), ("offset", T.LongType()))])
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.list_(pa.int32())),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])

# How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs so long that merging them is slow or splitting them runs out of stack in the quick encoder.
_LONG_RUN = re.compile(r"\s{500}|\S{500}")


@cache
def byte_bpe(folder: str, special: bool = False) -> Callable[[str], np.ndarray]:
    """The encoder of ``byte_bpe_50k`` in ``folder``.

    Strings of special tokens count as ordinary text, or with ``special`` as those tokens.

    Two libraries give the same ids: one is several times as fast on ordinary
    texts, the other stays linear on long runs without a break.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    quick = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    steady = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    steady.encode_special_tokens = not special
    marks = [t.content for t in steady.get_added_tokens_decoder().values()] if special else []

    def encode(text: str) -> np.ndarray:
        if any(m in text for m in marks) or _LONG_RUN.search(text):
            return np.array(steady.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(quick.encode_ordinary(text), dtype=np.uint32)

    return encode


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths into which a document of ``n`` tokens is cut: whole sequences first, then ever smaller classes."""
    out = [capacity] * (n // capacity)
    n %= capacity
    while n:
        k = capacity // n  # pieces of this class in a sequence
        length = n if n >= (1 - SLACK) * (capacity // k) else capacity // (k + 1)
        out.append(length)
        n -= length
    return out


class Bins:
    """Open sequences of one task, one for each class."""

    def __init__(self, capacity: int):
        self.next_id = TaskContext.get().partitionId() << 32
        self.capacity = capacity
        self.open: dict[int, list[list]] = {}

    def close(self, pieces: list[list]) -> list[list]:
        self.place(pieces[:1])
        number, at = min(p[-2] for p in pieces if p[-2] is not None), 0
        for p in pieces:
            p[-2:] = number, at
            at += p[2]
        return pieces

    def place(self, pieces: list[list]) -> None:
        """Number the pieces that have no place yet."""
        for p in pieces:
            if p[-2] is None:
                p[-2] = self.next_id
                self.next_id += 1

    def add(self, piece: list) -> list[list]:
        """Take a piece; return the pieces of its sequence if that is now full."""
        k = self.capacity // piece[2]
        held = self.open.setdefault(k, [])
        held.append(piece)
        return self.close(self.open.pop(k)) if len(held) == k else []

    def rest(self) -> list[list]:
        left = [p for held in self.open.values() for p in held]
        self.place(left)
        return left

    def close_rest(self) -> Iterator[list]:
        """Put what is left into sequences by first fit, longest pieces first."""
        free: list[list] = []
        for p in sorted(self.rest(), key=lambda p: (-p[2], p[0], p[1])):
            home = next((b for b in free if b[0] >= p[2]), None)
            if not home:
                free.append(home := [self.capacity, []])
            home[0] -= p[2]
            home[1].append(p)
        for _, pieces in free:
            yield from self.close(pieces)


def _batches(rows: Iterator[list], at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    held: list[list] = []
    size = 0
    for r in rows:
        held.append(r)
        size += 1 + (len(r[5]) // 16 if r[5] is not None else 0)
        if size >= at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, keep_ids: bool = True,
         special: bool = False) -> DataFrame:
    """Cut and pack all documents (``doc_id``, ``text``); one row a piece.

    ``start`` and ``length`` say which tokens of its document a piece holds,
    ``sequence_id`` and ``offset`` where they go, ``ids_crc32`` guards them.
    ``ids`` holds the tokens, or null without ``keep_ids``.  With ``special`` the
    texts may hold special tokens, which is only safe for texts of one's own.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "packing")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = byte_bpe(tokenizer_dir, special), Bins(capacity)

        def rows() -> Iterator[list]:
            for b in batches:
                for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END_TOKEN)).astype("<u4")
                    at = 0
                    for n in cut_lengths(len(ids), capacity):
                        part = ids[at:at + n]
                        yield from bins.add([doc, at, n, zlib.crc32(part), len(ids),
                                             part.astype(np.int32) if keep_ids else None, None, None])
                        at += n
            yield from bins.rest()

        return _batches(rows())

    def further(last: bool) -> Callable:
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins = Bins(capacity)

            def rows() -> Iterator[list]:
                for b in batches:
                    for row in zip(*(c.to_pylist() for c in b.columns)):
                        yield from bins.add(list(row))
                yield from bins.close_rest() if last else bins.rest()

            return _batches(rows())
        return fill

    def save(df: DataFrame, level: int) -> DataFrame:
        """Full and open sequences go to folders of their own, so that only the open ones are read again."""
        df.withColumn("open", F.col("offset").isNull()).write.partitionBy("open").parquet(f"{root}/{level}")
        return spark.read.schema(T.StructType([*PIECES, T.StructField("open", T.BooleanType())])).parquet(f"{root}/{level}")

    done, level, tasks = [], 0, 1 << 40
    table = save(docs.select("doc_id", "text").mapInArrow(first, PIECES), 0)
    while True:
        done.append(table.where(~F.col("open")).drop("open"))
        left = table.where("open").drop("open")
        pieces = left.count()
        if not pieces:
            break
        tasks = min(-(-pieces // GATHERED), max(1, tasks // 2))  # fewer each time
        level += 1
        left = left.repartitionByRange(tasks, "sequence_id") if tasks > 1 else left.coalesce(1)
        table = save(left.sortWithinPartitions("sequence_id").mapInArrow(further(tasks == 1), PIECES), level)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def packing_report(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every piece with its place in a sequence and a checksum of its tokens, special ones included."""
    return pack(docs, tokenizer_dir, keep_ids=False, special=True).drop("ids")
