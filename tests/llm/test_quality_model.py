"""The quality classifier: accuracy on held-out texts, and its features."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import quality_model as quality


def invented(rng, good):
    """An invented text; the bad ones have separators between words or repeat a word."""
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(20, 80))]
    if good:
        return " ".join(words)
    return rng.choice([" | ".join(words), " ".join([words[0]] * 50)])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, i % 3 > 0), int(i % 3 > 0), 0) for i in range(900)]
    both = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4)
    return both.select("doc_id", "text", F.lit("x").alias("label"), F.lit("x").alias("draw")), both.drop("text")


def test_predicts_held_out_texts(labelled):
    docs, labels = labelled
    rows = quality.quality_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 150 and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.97


def test_labels_of_held_out_texts_have_no_effect(labelled):
    """Neither do sources, languages or the order of rows."""
    docs, labels = labelled
    turned = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = ({r["doc_id"]: r["score"] for r in quality.quality_report(d, t).collect()}
            for d, t in ((docs, labels), (docs.repartition(9).withColumn("lang", F.lit("en")), turned)))
    assert a == b


def test_features_one_by_one():
    """Each feature has its own hash, whatever stands around it; equal neighbours share one."""
    assert len(quality.features(None)) == len(quality.features("")) == 1
    text = "ab cdé  ab ab"
    runs = [text[i:i + n] for n in quality.RUNS for i in range(len(text) - n + 1)]
    assert len(quality.features(text)) == len(runs) + 4 + 3 + 1
    assert len(set(quality.features(text))) == len(set(runs)) + 2 + 3 + 1
    assert len(set(quality.features("xy xy")) & set(quality.features("pq pq"))) == 2  # the pair and the end
    assert not set(quality.features("abc")[:-1]) & set(quality.features("cba")[:-1])


def test_long_texts_are_read_in_blocks(monkeypatch):
    rng = random.Random(1)
    text = "".join(rng.choice("abc ") for _ in range(1000))
    whole = quality.features(text)
    monkeypatch.setattr(quality, "_BLOCK", 100)
    parts = quality.features(text)
    assert len(set(whole) & set(parts)) > 0.8 * len(set(whole)) and len(parts) > 0.9 * len(whole)
