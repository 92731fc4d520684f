"""Tell the language of texts by rank-order profiles of their n-grams.

Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994): a profile lists
the most frequent n-grams of a language, most frequent first.  A text's own
profile is compared with each of them: every n-gram adds the distance between
its two ranks, or the longest possible distance if the language lacks it.  The
language with the least total is the answer.

N-grams are one to three letters, in lower case; anything that is not a letter
counts as one gap between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAMS = 300
# At most about this many texts a language are read to learn its profile.
TEXTS_PER_LANGUAGE = 2000
_GAP = 1


@cache
def _letters() -> np.ndarray:
    """By code point: its lower-case letter, or the gap."""
    table = np.full(0x110000, _GAP, dtype=np.uint64)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            table[c] = ord(x.lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers of 21 bits a letter, and their counts."""
    none = np.empty(0, dtype=np.uint64)
    if not text:
        return none, none
    c = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le"), dtype=np.uint32)]
    c = c[np.concatenate(([True], (c[1:] != _GAP) | (c[:-1] != _GAP)))]  # one gap at a time
    if len(c) < 3:
        return none, none
    two = (c[:-1] << np.uint64(21)) | c[1:]
    three = (two[:-1] << np.uint64(21)) | c[2:]
    grams = np.sort(np.concatenate((c[c != _GAP], two, three)))
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def profile(grams: np.ndarray, counts: np.ndarray, size: int = GRAMS) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equal counts by number."""
    return grams[np.lexsort((grams, -counts.astype(np.int64)))[:size]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   texts: int = TEXTS_PER_LANGUAGE, size: int = GRAMS) -> dict[str, list[int]]:
    """Profiles by language, from about ``texts`` rows of each at most, chosen by hash.

    Rows without text or language are left out.  The result holds ``size``
    numbers a language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(*labelled.columns).alias("pick"))
    share = {r["lang"]: texts / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return {}
    part = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    rows = rows.where(F.pmod("pick", F.lit(1 << 20)) < part * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[str, list[np.ndarray]] = {}
            for k, t in zip(b.column(0), b.column(1)):
                found.setdefault(k.as_py(), []).append(np.stack(ngrams(t.as_py())))
            for k, parts in found.items():
                g, n = np.concatenate(parts, axis=1)
                g, at = np.unique(g, return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": [k] * len(g), "gram": g.astype(np.int64),
                    "n": np.bincount(at, weights=n, minlength=len(g)).astype(np.int64)})

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    found: dict[str, list[int]] = {}
    for r in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(r["lang"], []).append(r["gram"])
    return found


def predict_language(text: Column, profiles: dict[str, list[int]], size: int = GRAMS) -> Column:
    """``struct(lang, score)``: the nearest profile, and 1 less the mean distance as a share of the longest possible.

    ``und`` with score 0 if the text is null or has no letter, or if there are
    no profiles.  Of equally near languages the first by name wins.
    """
    names = sorted(profiles)
    known = []
    for name in names:
        g = np.array(profiles[name], dtype=np.uint64)
        order = np.argsort(g)
        known.append((g[order], order))

    def nearest(text: str | None) -> dict:
        own = profile(*ngrams(text), size)
        if not len(own) or not names:
            return {"lang": UNKNOWN, "score": 0.0}
        ranks, off = np.arange(len(own)), []
        for g, order in known:
            at = np.minimum(np.searchsorted(g, own), len(g) - 1)
            off.append(np.where(g[at] == own, np.minimum(np.abs(order[at] - ranks), size), size).sum())
        best = int(np.argmin(off))
        return {"lang": names[best], "score": 1 - float(off[best]) / (size * len(own))}

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    return F.arrow_udf(lambda texts: pa.array([nearest(t.as_py()) for t in texts], type=kind),
                       "struct<lang:string,score:double>")(text)


def held_out(key: Column) -> Column:
    """Whether a row is in the fifth that is kept from learning, for measuring accuracy."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """Per document the predicted language; the profiles are learned from the documents that aren't held out."""
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))).select("text", "lang", "doc_id"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict_language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
