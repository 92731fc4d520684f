"""Remove passages that repeat an earlier document.

A passage is a run of ``LEAST`` words or more.  The suffixes of all documents (by word)
form one suffix tree, whose internal nodes at that depth or deeper are the repeated
passages.  The tree is built in parts that fit into memory.

Suffixes are dealt out by a prefix.  To keep neighbours together, the prefix of a suffix
doesn't begin at its first word but at its anchor: of the runs of ``PREFIX`` words in its
first ``LEAST`` words, the one with the smallest hash.  Equal passages have equal anchors,
so they meet in one part; and as about six suffixes in a row share an anchor, they travel
as one piece of text.  Where a prefix is so frequent that its part would not fit (a notice
on a third of all pages), it is lengthened to all ``LEAST`` words of a suffix, and the
smallest document of each such passage is found by a pre-aggregated minimum.

Each part is built from the root down, one word at a time.  A branch with a single
suffix is cut off at once, so most text is left behind after a few words.  Words are
compared as they are, hashes only deal out the work.  Of the suffixes below a node at depth
``LEAST``, those of the smallest ``doc_id`` stay; runs of the others are the maximal repeats
to be removed.

Null and empty texts have no words.  Rows without ``doc_id`` come after all others: what they
repeat is removed from them, but nothing is removed for their sake.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import words_of
from eventlake.session import stored

LEAST = 13
PREFIX = 3
# Pieces of text in the part of the tree that one task builds.
GROUP = 200_000
# Text, in bytes, by which frequent prefixes are found, at least and for each part.  It decides only how the work is dealt out.
SAMPLED = 4_000_000
SAMPLED_EACH = 20_000
# Text, in bytes, of the documents that are cleaned together.
BLOCK = 8_000_000
# Pieces that are dealt out together.
CHUNK = 100_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_SPANS = "block int, keys binary, starts binary, ends binary"
_NO_ID = (1 << 63) - 1


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A code for each ordered pair of codes."""
    x = ((a * _A) ^ (b + _C)) * _B
    return x ^ (x >> np.uint64(32))


def anchored_pieces(words: list[bytes], least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with the same words at their anchors: the first and last suffix of each, and the code of those words."""
    n = len(words) - least + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    width = min(PREFIX, least)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    codes = hashes[:len(words) - width + 1]
    for i in range(1, width):
        codes = _mix(codes, hashes[i:i + len(codes)])
    best = codes[:n]
    for i in range(1, least - width + 1):
        best = np.minimum(best, codes[i:i + n])
    first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
    return first, np.append(first[1:], n) - 1, best[first]


def repeats_in(pieces: list[bytes], docs: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal repeats within pieces of documents: piece, first word and end.

    Builds the tree of all suffixes of ``least`` words or more.  A suffix repeats if
    one of a smaller document shares its first ``least`` words.
    """
    sizes = np.fromiter((p.count(b" ") + 1 for p in pieces), dtype=np.int64, count=len(pieces))
    names: dict[bytes, int] = {}
    every = chain.from_iterable(map(bytes.split, pieces))  # holds the words of one piece at a time
    words = np.fromiter(map(names.setdefault, every, count()), dtype=np.int64, count=int(sizes.sum()))
    del names
    begin = np.cumsum(sizes) - sizes
    suffixes = sizes - least + 1
    piece = np.repeat(np.arange(len(pieces)), suffixes)
    at = np.arange(len(piece)) + np.repeat(begin - (np.cumsum(suffixes) - suffixes), suffixes)
    node = words[at]
    for depth in range(1, least + 1):
        # ``node`` tells apart the branches of this depth; those with one suffix end here.
        order = np.argsort(node)
        ranked = node[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, bool)
        many = ~(new & np.append(new[1:], True)[:len(new)])
        order, branch = order[many], np.cumsum(new)[many]
        piece, at = piece[order], at[order]
        node = branch if depth == least else branch << 32 | words[at + depth]
    if not len(at):
        return piece, at, at
    own, first = docs[piece], np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    again = own > np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(own))))
    order = np.argsort(at[again])
    piece, at = piece[again][order], at[again][order]
    if not len(at):
        return piece, at, at
    starts = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1]))))
    ends = np.append(starts[1:], len(at)) - 1
    return piece[starts], at[starts] - begin[piece[starts]], at[ends] - begin[piece[starts]] + least


def _spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, blocks: int) -> pa.Table:
    """Spans of words, one row for each block of documents."""
    block = keys % blocks
    order = np.argsort(block, kind="stable")
    rows = [(int(block[part[0]]), *(x[part].tobytes() for x in (keys, starts, ends)))
            for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(part)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (
        pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["block", "keys", "starts", "ends"])


def repeated_passages(docs: DataFrame, size: int, blocks: int, least: int = LEAST, group: int = GROUP) -> DataFrame:
    """The maximal repeats in ``docs`` (``key``, ``id``, ``text``), as spans of words.

    A row holds what one part of the tree found for one of the ``blocks`` of documents:
    the ``keys`` of the documents, ``starts`` and ``ends``.  ``size`` is the number of bytes
    of all texts.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text in b.column(0):
                codes, n = np.unique(anchored_pieces(words_of(text.as_py()), least)[2], return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "n": n})

    # A piece has over 30 bytes of its own, so this is more than enough for every frequent prefix to stand out.
    share = min(1.0, (SAMPLED + SAMPLED_EACH * size / 30 / group) / max(size, 1))
    counts = stored(docs.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).select("text").mapInArrow(
        prefixes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "prefixes")
    groups = max(1, -int(-(counts.agg(F.sum("n")).first()[0] or 0) / share // group))
    # At most two for each part.
    frequent = np.array([r["code"] for r in counts.where(F.col("n") > group / 2 * share).select("code").collect()],
                        dtype=np.int64).view(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch], often: bool) -> Iterator[tuple]:
        """Per document its key, id, text of words, bounds of words in it, and pieces; with frequent prefixes or the others."""
        for b in batches:
            for key, doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                words = words_of(text.as_py())
                first, last, codes = anchored_pieces(words, least)
                mine = np.isin(codes, frequent) == often
                if mine.any():
                    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
                    yield key, doc, b" ".join(words), np.concatenate(([0], ends[:-1] + 1)), ends, first[mine], last[mine], codes[mine]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a part of the tree and chunk of documents."""
        held, n = [], 0
        for key, doc, text, starts, ends, first, last, codes in cut(batches, False):
            for i in range(0, len(first), CHUNK):
                own, to = slice(i, i + CHUNK), codes[i:i + CHUNK] % np.uint64(groups)
                pieces = [text[a:b] for a, b in zip(starts[first[own]].tolist(), ends[last[own] + least - 1].tolist())]
                held.append((pieces, np.full(len(to), key), np.full(len(to), doc), first[own], to))
                n += len(to)
                if n > CHUNK:
                    yield _dealt(held)
                    held, n = [], 0
        if held:
            yield _dealt(held)

    def _dealt(held: list[tuple]) -> pa.RecordBatch:
        pieces = [p for h in held for p in h[0]]
        keys, docs, first, to = (np.concatenate([h[i] for h in held]) for i in range(1, 5))
        order, z, rows = np.argsort(to, kind="stable"), zstandard.ZstdCompressor(level=3), []
        for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
            rows.append((int(to[part[0]]), z.compress(b"\n".join([pieces[i] for i in part.tolist()])),
                         z.compress(np.concatenate([keys[part], docs[part], first[part]]).tobytes())))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                          names=["part", "pieces", "places"])

    def subtree(table: pa.Table) -> pa.Table:
        z = zstandard.ZstdDecompressor()
        pieces = [p for row in table["pieces"] for p in z.decompress(row.as_py()).split(b"\n")]
        places = [np.frombuffer(z.decompress(row.as_py()), dtype=np.int64).reshape(3, -1) for row in table["places"]]
        keys, docs, first = np.concatenate(places, axis=1)
        piece, starts, ends = repeats_in(pieces, docs, least)
        return _spans(keys[piece], first[piece] + starts, first[piece] + ends, blocks)

    found = docs.select("key", "id", "text").mapInArrow(deal, "part int, pieces binary, places binary").groupBy(
        "part").applyInArrow(subtree, _SPANS)
    if len(frequent):
        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, doc, text, starts, ends, first, last, _ in cut(batches, True):
                every = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
                for at in (every[i:i + CHUNK] for i in range(0, len(every), CHUNK)):
                    yield pa.RecordBatch.from_pydict({
                        "passage": pa.array([text[a:b] for a, b in zip(starts[at].tolist(), ends[at + least - 1].tolist())], pa.binary()),
                        "key": np.full(len(at), key), "id": np.full(len(at), doc), "at": at})

        def as_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keys, at = (c.to_numpy() for c in b.columns)
                yield from _spans(keys, at, at + least, blocks).to_batches()

        often = docs.select("key", "id", "text").mapInArrow(passages, "passage binary, key long, id long, at long")
        least_ids = often.groupBy("passage").agg(F.min("id").alias("least"))
        found = found.union(often.join(least_ids, "passage").where("id > least").select("key", "at").mapInArrow(as_spans, _SPANS))
    return stored(found, "repeats")


def remove_repeats(docs: DataFrame, least: int = LEAST, group: int = GROUP) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space.

    A word goes if any repeated passage covers it.  Texts are compressed for the
    one time they are shuffled, to meet what was found in them.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = -(-size // BLOCK) or 1
    # Rows that agree in id and text share a key, and all that is found for it.
    docs = docs.select(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("key"), "doc_id",
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")

    def shrink(texts: pa.Array) -> pa.Array:
        z = zstandard.ZstdCompressor(level=3)
        return pa.array([z.compress((t.as_py() or "").encode()) for t in texts], type=pa.binary())

    def clean(texts: pa.Table, found: pa.Table) -> pa.Table:
        keys, starts, ends = (np.frombuffer(b"".join(found[c].to_pylist()), dtype=np.int64) for c in ("keys", "starts", "ends"))
        order = np.argsort(keys, kind="stable")
        keys, starts, ends = keys[order], starts[order], ends[order]
        z, out = zstandard.ZstdDecompressor(), []
        for key, doc, t in zip(texts["key"].to_pylist(), texts["doc_id"].to_pylist(), texts["packed"]):
            words = keep = z.decompress(t.as_py()).split()
            own = slice(*np.searchsorted(keys, [key, key + 1]))
            if own.start < own.stop:
                edges = np.bincount(starts[own], minlength=len(words) + 1) - np.bincount(ends[own], minlength=len(words) + 1)
                keep = list(compress(words, np.cumsum(edges[:-1]) == 0))
            out.append((doc, len(words), len(words) - len(keep), b" ".join(keep).decode()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, (
            pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["doc_id", "n_words", "n_removed", "kept_text"])

    packed = docs.select(F.pmod("key", F.lit(blocks)).cast("int").alias("block"), "key", F.col("doc_id").cast("long").alias("doc_id"),
                         F.arrow_udf(shrink, "binary")("text").alias("packed"))
    found = repeated_passages(docs, size, blocks, least, group)
    return packed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document how many words go, and a digest of those that stay."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
