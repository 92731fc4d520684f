"""A quality classifier that learns from labelled texts.

A text becomes the average of learned vectors, one for each of its words, pairs of
neighbouring words, and runs of three or four characters.  All pairs of equal words share
a vector.  A softmax layer on top gives the probability of either label.  Vectors belong to hash buckets, so the model has the
same size whatever the vocabulary.  All are trained together by stochastic gradient
descent.

As the layer is linear, only the difference that a bucket makes to the two labels is
needed for scoring: the model that tasks receive is one number a bucket.

Null and empty texts have the feature that ends every text, and get its score.  Without
examples of both labels every score is 0.5.  Examples without a text count as empty
texts; those without a label are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
RUNS = (3, 4)
# The model learns from a random sample of the labelled texts with about this many characters in all.
SAMPLED_CHARACTERS = 12_000_000
DIMENSIONS = 8
PASSES = 12
RATE = 0.5
# Documents score at least this much to be predicted good.
THRESHOLD = 0.7

# Texts are read in blocks of so many characters, to bound memory; no feature reaches across blocks.
_BLOCK = 1 << 20
# The pair of a word and itself, whatever the word.
_REPEATED = np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def _block_features(chars: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words, pairs of words and runs of characters of one block."""
    out = []
    for n in RUNS:
        run = np.full(max(0, len(chars) - n + 1), n, np.uint64)
        for i in range(n):
            run = (run ^ chars[i:len(chars) - n + 1 + i]) * _A
        out.append(run)
    inside = np.concatenate(([False], (chars != 32) & ((chars < 9) | (chars > 13)), [False]))  # not white space
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        # The place within the word goes into each character's hash, so the sum depends on their order.
        lengths = ends - starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        words = np.add.reduceat(_mixed((chars[inside[1:-1]] + (place.astype(np.uint64) << np.uint64(24))) * _A), begins)
        pairs = np.where(words[1:] == words[:-1], _REPEATED, words[:-1] * _A + words[1:])
        out += [words, pairs]
    return out


def features(text: str | None) -> np.ndarray:
    """Buckets of all features of a text, repeats included; the last one ends the text."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found = [f for i in range(0, len(chars), _BLOCK) for f in _block_features(chars[i:i + _BLOCK])]
    return (_mixed(np.concatenate([*found, np.zeros(1, np.uint64)])) & np.uint64(BUCKETS - 1)).astype(np.int64)


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 0) -> np.ndarray:
    """What each bucket adds to the odds of label 1, learned from (label, buckets, their shares of the text)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    if len({label for label, _, _ in examples}) < 2:
        return layer[:, 0] @ vectors.T
    total, done = PASSES * len(examples), 0
    for _ in range(PASSES):
        for i in rng.permutation(len(examples)):
            label, buckets, shares = examples[i]
            hidden = shares @ vectors[buckets]
            odds = np.exp(hidden @ layer - (hidden @ layer).max())
            error = odds / odds.sum()
            error[label] -= 1
            error *= RATE * (1 - done / total)
            back = layer @ error
            layer -= np.outer(hidden, error)
            vectors[buckets] -= np.outer(shares, back)
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0])


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on the texts of ``docs`` (``doc_id``, ``text``) that have a ``label`` of 0 or 1 in ``labels``.

    The result goes to :func:`quality_score`.  Features are counted by all tasks.  One
    task trains, on a sample of bounded size that depends only on ids, so other texts
    stay where they are.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    size = docs.select("doc_id", F.length("text").alias("size")).join(labels, "doc_id").agg(F.sum("size")).first()[0] or 0
    sampled = draw < int((1 << 30) * min(1, SAMPLED_CHARACTERS / max(1, size)))
    examples = docs.select("doc_id", "text").where(sampled).join(labels.where(sampled), "doc_id").select(
        draw.alias("draw"), "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for draw, label, text in zip(b.column(0), b.column(1), b.column(2)):
                buckets, counts = np.unique(features(text.as_py()), return_counts=True)
                shares = (counts / counts.sum()).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"draw": [draw.as_py()], "label": [label.as_py()], "buckets": [
                    buckets.astype("<i4").tobytes()], "shares": [shares.tobytes()]}, schema=sparse)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label.as_py(), np.frombuffer(buckets.as_py(), "<i4"), np.frombuffer(shares.as_py(), np.float32))
                for b in batches for label, buckets, shares in zip(*b.columns[1:])]
        yield pa.RecordBatch.from_pydict({"model": [train(rows).astype("<f4").tobytes()]})

    sparse = pa.schema([("draw", pa.int64()), ("label", pa.int32()), ("buckets", pa.binary()), ("shares", pa.binary())])
    counted = examples.mapInArrow(count, "draw long, label int, buckets binary, shares binary")
    model = counted.repartition(1).sortWithinPartitions("draw", "label", "buckets").mapInArrow(fit, "model binary").collect()
    return np.frombuffer(model[0].model, "<f4") if model else np.zeros(BUCKETS, np.float32)


def quality_score(text: Column, model: np.ndarray) -> Column:
    """Probability of label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-float(model[features(t)].mean(dtype=np.float64)))) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model by: every fourth one, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The score of each document by a model that learned from the labelled documents that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = learn_quality(docs, known)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
