"""Group near-duplicate documents by SimHash.

The fingerprint of a text has 64 bits; each is the majority of that bit over
the hashes of all word shingles.  Documents whose fingerprints differ in at most
``MOST_BITS`` bits are linked, and linked documents form a group.

Candidates come from the pigeonring principle (Qin and Xiao, 2018).  Divide the
64 bits into m segments on a ring.  If two fingerprints differ in at most t
bits, then from some segment on, every chain of l segments differs in at most
l t / m bits.  With t = 2 and m = 8 the first three segments of that chain are
equal, the next four differ in one bit at most, and all eight in two.  So pairs
are joined on 24 equal bits, eight times, and most false ones fall to the budget
of a longer chain before their full distance is computed.

Documents with one fingerprint are one node of the graph.  If very many
different fingerprints share 24 bits, as variants of one document do, their
pairs are not listed.  Two fingerprints are within two bits exactly if flipping
at most one bit of each gives a common value; so each is linked to the smallest
fingerprint that shares one of its 65 values, which gives the same groups with
65 rows a fingerprint.

Texts with fewer words than a shingle are one shingle; texts without words have
fingerprint 0 and are linked like all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import words_of
from eventlake.operators.components import connected_components
from eventlake.session import stored

SHINGLE = 3
MOST_BITS = 2
SEGMENTS = 8
WIDTH = 64 // SEGMENTS
# Fingerprints with the same 24 bits up to which they are compared in pairs.
CROWD = 64

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = [w.translate(_LOWER) for w in words_of(text)]
    if not words:
        return 0
    joined, shingle = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column."""
    return F.arrow_udf(lambda texts: pa.array([fingerprint(t.as_py(), shingle) for t in texts], type=pa.int64()),
                       "long")(text)


def _turned(value: Column, bits: int) -> Column:
    """A 64-bit value rotated to the left."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def near_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints (distinct, column ``print``) within ``MOST_BITS`` bits.

    Every link is true.  Pairs that only differ through a crowd of
    fingerprints may be linked through others of it.
    """
    chains = prints.select("print", F.posexplode(F.array(*(_turned(F.col("print"), i * WIDTH) for i in range(SEGMENTS)))))
    equal = 3 * WIDTH  # the budget of one, two and three segments is below one bit
    chains = chains.select("print", F.col("pos").alias("start"), F.shiftrightunsigned("col", 64 - equal).alias("head"),
                           F.col("col").alias("turned"))
    crowds = chains.groupBy("start", "head").count().where(F.col("count") > crowd).select("start", "head")
    crowds = stored(crowds, "simhash-crowds")
    a = chains.join(crowds, ["start", "head"], "left_anti") if not crowds.isEmpty() else chains
    b = a.select(F.col("start").alias("other_start"), F.col("head").alias("other_head"), F.col("print").alias("other"),
                 F.col("turned").alias("other_turned"))
    differ = F.col("turned").bitwiseXOR(F.col("other_turned"))
    pairs = a.join(b, (F.col("start") == F.col("other_start")) & (F.col("head") == F.col("other_head"))
                   & (F.col("print") < F.col("other"))
                   & (F.bit_count(F.shiftrightunsigned(differ, WIDTH)) <= 1)  # seven segments: 7 * 2 / 8 < 2
                   & (F.bit_count(differ) <= MOST_BITS)).select(F.col("print").alias("u"), F.col("other").alias("v"))
    if crowds.isEmpty():
        return pairs
    crowded = chains.join(crowds, ["start", "head"], "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    flipped = crowded.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    least = flipped.groupBy("value").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    return pairs.union(flipped.join(least, "value").where("print > least").select("print", "least"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document (``doc_id``, ``text``): its fingerprint ``print`` and ``component_id``, the group's smallest doc_id."""
    marked = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")), "simhash")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-prints")
    groups = connected_components(near_fingerprints(prints.select("print")))
    # A group's smallest doc_id is the least of its fingerprints' smallest.
    roots = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(roots.join(least, "root").select("print", "component_id"), "print")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint in hexadecimal digits and its group."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
