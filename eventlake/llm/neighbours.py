"""Group near-duplicate embeddings by their nearest-neighbour graph.

NN-descent (Dong, Moses and Li, 2011): neighbours of neighbours are likely to be
neighbours.  Each vector keeps a short list of its nearest; in every round the
vectors in and around one list are compared with each other, and lists improve.
The lists start from random projections: vectors that point the same way are
close in the order of at least one projection.

Links are the list entries at or above the threshold, and linked vectors form a
component.  A list full of links is saturated and can't show them all.  So the search
goes on with lists that also hold the nearest vectors of other components, until it
joins no more of them: a crowd of close vectors can't hide the next crowd.  At the end
vectors are compared in blocks within components, which finds every link there and
never lists the pairs.

An audit compares a sample of vectors with all others.  While linked vectors miss too
many of their links, there are more projections and rounds.

Vectors are compared only with those of the same label and length.  A null, zero or
empty vector, one with null or non-finite components, and one without label link
with nothing.  Equal vectors of a label are one node that counts for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.session import stored

THRESHOLD = 0.98
NEIGHBOURS = 8
PROJECTIONS = 4
ROUNDS = 2
RECALL = 0.95
# The audit draws vectors until so many of them have links, starting with AUDITED and ending with MOST_AUDITED.
LINKED = 100
AUDITED = 200
MOST_AUDITED = 12_800
BLOCK = 1024

# Whether an entry is outside the component of the list's owner.
_LISTS = "id long, near array<struct<cosine:double,id:long,outside:boolean>>"
_NEAR = pa.list_(pa.struct([("cosine", pa.float64()), ("id", pa.int64()), ("outside", pa.bool_())]))


def _units(vectors: list[bytes]) -> np.ndarray:
    v = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers in range
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[list]]:
    """Columns of each run of rows that agree in the first ``keys`` columns; the batches are sorted by those."""
    held: list[list] | None = None
    for b in batches:
        cols = [c.to_pylist() for c in b.columns]
        if held:
            cols = [h + c for h, c in zip(held, cols)]
        names = list(zip(*cols[:keys]))
        at = 0
        for i in range(1, len(names)):
            if names[i] != names[at]:
                yield [c[at:i] for c in cols]
                at = i
        held = [c[at:] for c in cols]
    if held and held[0]:
        yield held


def _nearest(ids: list[int], roots: list[int], vectors: list[bytes], size: int) -> Iterator[tuple[int, list[dict]]]:
    """Compare vectors with each other: for each, its ``size`` nearest and its ``size`` nearest of other components."""
    n = min(size, len(ids) - 1)
    if n < 1:
        return
    units, own = _units(vectors), np.array(roots)
    cosines, outside = units @ units.T, own[:, None] != own
    np.fill_diagonal(cosines, -2)
    best = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
    if outside.sum() < len(ids) * (len(ids) - 1):
        best = np.hstack((best, np.argpartition(-np.where(outside, cosines, -2), n - 1, axis=1)[:, :n]))
    for i, near in enumerate(best.tolist()):
        yield ids[i], [{"cosine": float(cosines[i, j]), "id": ids[j], "outside": bool(outside[i, j])}
                       for at, j in enumerate(dict.fromkeys(near)) if at < n or outside[i, j]]


def _lists(rows: Iterator[tuple[int, list[dict]]]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, list[dict]]] = []
    for r in rows:
        held.append(r)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], _NEAR)],
                                             names=["id", "near"])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], _NEAR)],
                                         names=["id", "near"])


def projected_neighbours(nodes: DataFrame, projections: int, size: int, seed: int) -> DataFrame:
    """First lists: the nearest within stretches of 4 * ``size`` nodes in the order of each random projection.

    The order is by the signs of sixteen projections, then by one more.
    """
    def project(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            u = _units([v.as_py()])[0]
            planes = np.random.default_rng([seed, len(u)]).standard_normal((projections, 17, len(u)))
            p = planes @ u
            code = (p[:, :16] > 0) @ (1 << np.arange(16))
            out.append([{"turn": t, "code": int(c), "at": float(x)} for t, (c, x) in enumerate(zip(code, p[:, 16]))])
        return pa.array(out, type=pa.list_(pa.struct([("turn", pa.int32()), ("code", pa.int32()), ("at", pa.float64())])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, list[dict]]]:
            before: list = []
            for run in _stretches(batches, 2 * size):
                key = run[0][0], run[1][0], run[2][0]
                own = run[3:]
                yield from _nearest(*(a + b for a, b in zip(before[1], own)) if before and before[0] == key else own, size)
                before = [key, own]
        return _lists(rows())

    placed = nodes.select("label", "width", "id", "root", "vector", F.explode(
        F.arrow_udf(project, "array<struct<turn:int,code:int,at:double>>")("vector")).alias("p"))
    order = ["label", "width", "p.turn", "p.code", "p.at", "id"]
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("label", "width", "p.turn", "id", "root", "vector").mapInArrow(compare, _LISTS))


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[list]]:
    """Runs of equal first three columns, in parts of at most ``length`` rows."""
    def parts() -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), length):
                yield b.slice(at, length)

    for b in parts():
        yield from _runs(iter([b]), 3)


def merge_lists(lists: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest of all lists of a node, and as many outside; a node is on few lists, so they fit into a row."""
    every = lists.groupBy("id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False).alias("near"))
    return every.select("id", F.array_union(
        F.slice("near", 1, size), F.slice(F.filter("near", lambda n: n["outside"]), 1, size)).alias("near"))


def regrouped(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """The lists with ``outside`` by the present components of ``nodes``."""
    root = nodes.select("id", "root")
    return lists.select("id", F.explode("near").alias("n")).join(root, "id").join(
        root.select(F.col("id").alias("_id"), F.col("root").alias("_root")), F.col("n.id") == F.col("_id")).groupBy("id").agg(
        F.collect_list(F.struct("n.cosine", "n.id", (F.col("root") != F.col("_root")).alias("outside"))).alias("near"))


def descend(nodes: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """One round: compare the vectors around each node with each other and add what they find to the lists.

    A node meets at most 2 * ``size`` others of its component and as many outside, its
    nearest in either direction, and takes part in as many comparisons, however popular it is.
    """
    edges = lists.select("id", F.explode("near").alias("n")).select(
        F.least("id", "n.id").alias("u"), F.greatest("id", "n.id").alias("v"), "n.cosine", "n.outside").groupBy(
        "u", "v", "outside").agg(F.max("cosine").alias("cosine"))
    both = edges.select(F.col("u").alias("hub"), F.col("v").alias("id"), "cosine", "outside").union(
        edges.select(F.col("v").alias("hub"), F.col("u").alias("id"), "cosine", "outside"))
    for end, other in (("hub", "id"), ("id", "hub")):
        rank = F.row_number().over(Window.partitionBy(end, "outside").orderBy(F.desc("cosine"), other))
        both = both.withColumn("rank", rank).where(F.col("rank") <= 2 * size).drop("rank")
    members = both.select("hub", "id").union(nodes.select(F.col("id").alias("hub"), "id")).join(
        nodes.select("id", "root", "vector"), "id").select("hub", "id", "root", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, list[dict]]]:
            for _, *members in _runs(batches, 1):
                yield from _nearest(*members, size)
        return _lists(rows())

    found = members.repartition("hub").sortWithinPartitions("hub").mapInArrow(compare, _LISTS)
    return merge_lists(lists.union(found), size)


def count_links(nodes: DataFrame, roots: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """``id, n_links`` for nodes of components (``node``, ``root``), counting each node's copies.

    A component is dealt into blocks, and each pair of blocks is compared by one task.
    """
    inside = nodes.join(roots.withColumnRenamed("node", "id"), "id")
    blocks = inside.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = inside.join(blocks, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, low, high, own, ids, copies, vectors in _runs(batches, 3):
            units, own, copies = _units(vectors), np.array(own), np.array(copies)
            n = np.zeros(len(ids), dtype=np.int64)
            a, b = np.flatnonzero(own == low[0]), np.flatnonzero(own == high[0])
            linked = units[a] @ units[b].T >= threshold
            if low[0] == high[0]:
                np.fill_diagonal(linked, False)
            n[a] = linked @ copies[b]
            if low[0] != high[0]:
                n[b] = copies[a] @ linked
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n)], names=["id", "n"])

    keys = ["root", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n_links"))


def audit(nodes: DataFrame, threshold: float) -> float:
    """Compare a sample of nodes with all: the share of a linked node's links that lie within its component, on average.

    Every linked node weighs the same, however many links it has.
    """
    total, sample = nodes.count(), AUDITED
    while True:
        r = _audited(nodes, threshold, sample / max(total, 1)).where("links > 0").agg(
            F.count("*").alias("linked"), F.avg(F.col("inside") / F.col("links")).alias("recall")).first()
        if r["linked"] >= LINKED or sample >= min(total, MOST_AUDITED):
            return 1.0 if r["recall"] is None else r["recall"]
        sample *= 4


def _audited(nodes: DataFrame, threshold: float, share: float) -> DataFrame:
    """``id, links, inside`` for about a ``share`` of the nodes, chosen by hash."""
    asked = nodes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share * (1 << 40)).select(
        "label", "width", "id", "root", "vector").collect()
    groups: dict[tuple, list] = {}
    for r in asked:
        groups.setdefault((r["label"], r["width"]), []).append(r)
    known = {k: (_units([bytes(r["vector"]) for r in rows]), np.array([r["id"] for r in rows]), np.array([r["root"] for r in rows]))
             for k, rows in groups.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {k: np.zeros((2, len(ids)), dtype=np.int64) for k, (_, ids, _) in known.items()}
        for b in (b.slice(at, BLOCK) for b in batches for at in range(0, len(b), BLOCK)):
            cols = [c.to_pylist() for c in b.columns]
            rows: dict[tuple, list[int]] = {}
            for i, k in enumerate(zip(cols[0], cols[1])):
                rows.setdefault(k, []).append(i)
            for k in rows.keys() & known.keys():
                units, ids, own = known[k]
                take = lambda c: np.array([cols[c][i] for i in rows[k]])
                linked = (_units([cols[4][i] for i in rows[k]]) @ units.T >= threshold) & (take(2)[:, None] != ids)
                found[k] += linked.sum(axis=0), (linked & (take(3)[:, None] == own)).sum(axis=0)
        for k, (links, inside) in found.items():
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"id": known[k][1][at], "links": links[at], "inside": inside[at]})

    return nodes.select("label", "width", "id", "root", "vector").mapInArrow(compare, "id long, links long, inside long").groupBy(
        "id").agg(F.sum("links").alias("links"), F.sum("inside").alias("inside"))


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD, size: int = NEIGHBOURS) -> DataFrame:
    """Per vector (``vec_id``, ``embedding``, ``label``): ``n_links``, ``component_id`` and ``kept``."""
    v = F.col("embedding").cast("array<double>")
    usable = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)

    def raw(vectors: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None else np.array(x.as_py(), dtype=np.float64).tobytes() for x in vectors], pa.binary())

    rows = stored(vectors.select("vec_id", "label", F.size(v).alias("width"), F.arrow_udf(raw, "binary")(
        F.when(usable & F.col("label").isNotNull(), v)).alias("vector")), "vectors")
    nodes = stored(rows.where("vector is not null").groupBy("label", "width", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-nodes")
    placed, lists, links, seed = nodes.withColumn("root", F.col("id")), None, None, 0
    while True:
        first = projected_neighbours(placed, PROJECTIONS, size, seed)
        lists = stored(merge_lists(first if lists is None else first.union(regrouped(lists, placed)), size), "neighbours")
        new = []
        for _ in range(ROUNDS + 1):
            if new:
                lists = stored(descend(placed, lists, size), "neighbours")
            new.append(lists.select(F.col("id").alias("u"), F.explode("near").alias("n")).where(
                F.col("n.outside") & (F.col("n.cosine") >= threshold)).select("u", F.col("n.id").alias("v")))
        # At first only full lists can hide links; later any link that joins components may lead to more.
        known = F.size(F.filter("near", lambda n: n["outside"] & (n["cosine"] >= threshold)))
        hidden = not lists.where(known >= (1 if seed else size)).isEmpty()
        links = stored(reduce(DataFrame.union, new if links is None else [links, *new]).distinct(), "vector-links")
        roots = stored(connected_components(links), "vector-roots")
        placed = stored(nodes.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "root", F.coalesce("root", "id")), "vector-nodes")
        seed += 1
        if not hidden and audit(placed, threshold) >= RECALL:
            break
    found = nodes.select("label", "width", "vector", "id", "copies").join(
        roots.withColumnRenamed("node", "id"), "id", "left").join(count_links(nodes, roots, threshold), "id", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(found, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
