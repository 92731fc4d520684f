"""Deal rows into shards of nearly equal bytes that hold similar rows.

A k-d tree over metadata columns: a node is split along the dimension in which
its rows spread widest, at the weighted median, where the weight is a row's
size.  Two aggregations a level find the medians of all nodes together: the
first sums the bytes of each value, the second those of the rows that share the
median's value, by a hash that breaks the tie.  Running totals over those sums
give the cuts, so that the driver receives one row a node and dimension.

Null counts as the lowest value of a dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventlake.llm.text import with_running_total
from eventlake.session import stored

SHARDS = 40
VALUES = 1024
TIES = 4096


@dataclass
class Node:
    """A part of the tree: ``leaves`` shards from ``first`` on.  A split node has a cut and two children.

    Rows below the cut's value of its dimension go left, and so do those with
    that value and a tie below the cut's.
    """

    first: int
    leaves: int
    dim: int = 0
    value: int = 0
    tie: int = 0
    children: tuple[Node, Node] | tuple[()] = ()


def _leaf(node: Node) -> Column:
    """The first shard of the node that a row is in, as nested conditions."""
    if not node.children:
        return F.lit(node.first)
    v = F.col(f"_dim{node.dim}")
    left = (v < node.value) | ((v == node.value) & (F.col("_tie") < node.tie))
    return F.when(left, _leaf(node.children[0])).otherwise(_leaf(node.children[1]))


def _scaled(dim: Column, low: float, high: float) -> Column:
    """A dimension as a whole number from 1 to VALUES - 1, null as 0."""
    wide = (high - low) or 1.0
    return F.coalesce(F.least(F.floor((dim - low) / wide * (VALUES - 1)) + 1, F.lit(VALUES - 1)), F.lit(0)).cast("int")


def with_rank(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the strings of column ``name`` replaced by their ranks among the distinct ones; null stays null.

    The names are sorted by range, so that no task holds them all.
    """
    names = stored(rows.select(F.col(name).alias("_name")).where("_name is not null").distinct().repartitionByRange("_name")
                   .sortWithinPartitions("_name").select("_name", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id()
                                                         .bitwiseAND((1 << 33) - 1).alias("_at")), "sorted-names")
    sizes = names.groupBy("_part").agg(F.count("*").alias("_n"))  # one row a task
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    ranks = names.join(before, "_part").select("_name", (F.col("_at") + F.col("_before")).alias("_rank"))
    return rows.join(ranks, F.col(name) == F.col("_name"), "left").withColumn(name, F.col("_rank")).drop("_name", "_rank")


def kd_shards(rows: DataFrame, key: str, size: str, dims: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, gapless from 0 in each shard.

    ``key`` identifies a row, ``size`` is its weight, ``dims`` are numeric
    columns.  ``rows`` should be a narrow table: it is read about fifteen times.
    """
    ends = rows.agg(F.count("*"), *(f(F.col(d).cast("double")) for d in dims for f in (F.min, F.max))).first()
    n = ends[0]
    table = rows.select("*", F.pmod(F.xxhash64(key), F.lit(TIES)).cast("int").alias("_tie"), *(
        _scaled(F.col(d).cast("double"), ends[2 * i + 1] or 0.0, ends[2 * i + 2] or 0.0).alias(f"_dim{i}")
        for i, d in enumerate(dims)))
    root = Node(0, shards)
    level = [root] if n and shards > 1 else []
    while level:
        nodes = {x.first: x for x in level}
        # Generated, so that filters on the node aren't moved below it, each with a copy of the whole tree.
        inside = table.select("*", F.explode(F.array(_leaf(root))).alias("_node")).where(F.col("_node").isin(*nodes))
        of_node = lambda value: F.create_map(*(F.lit(x) for n in level for x in (n.first, value(n))))[F.col("_node")]
        sums = inside.select("_node", size, F.posexplode(F.array(*(f"_dim{i}" for i in range(len(dims)))))).groupBy(
            "_node", "pos", "col").agg(F.sum(size).alias("bytes"))
        group = Window.partitionBy("_node", "pos")
        cuts = _cuts(sums.withColumns({"goal": F.sum("bytes").over(group) * of_node(lambda n: n.leaves // 2 / n.leaves),
                                       "wide": F.max("col").over(group) - F.min("col").over(group)}), ["_node", "pos"], "col")
        left = {}
        for r in sorted(cuts, key=lambda r: (r["wide"], -r["pos"])):  # the widest comes last
            x = nodes[r["_node"]]
            x.dim, x.value, left[x.first] = r["pos"], r["col"], r["left"]
        at_cut = F.get(F.array(*(f"_dim{i}" for i in range(len(dims)))), of_node(lambda n: n.dim)) == of_node(lambda n: n.value)
        ties = inside.where(at_cut).groupBy("_node", "_tie").agg(F.sum(size).alias("bytes"))
        for r in _cuts(ties.withColumn("goal", of_node(lambda n: left.get(n.first, 0.0))), ["_node"], "_tie"):
            nodes[r["_node"]].tie = r["_tie"]
        level = []
        for first, x in nodes.items():
            half = x.leaves // 2
            x.children = Node(first, half), Node(first + half, x.leaves - half)
            level += [c for c in x.children if c.leaves > 1]
    dealt = table.withColumn("shard", _leaf(root)).drop("_tie", *(f"_dim{i}" for i in range(len(dims))))
    return with_running_total(dealt.withColumn("_one", F.lit(1)), "shard", key, "_one", n, "slot").drop("_one")


def _cuts(sums: DataFrame, group: list[str], value: str) -> list[Row]:
    """By group the value at which the running total of ``bytes`` passes ``goal``, and what of the goal is ``left`` there."""
    before = F.sum("bytes").over(Window.partitionBy(*group).orderBy(value)) - F.col("bytes")
    return sums.withColumn("left", F.col("goal") - before).where("left >= 0 and left < bytes").collect()


def sharding_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all documents by source, language and size; ``grown_shard`` is null, as more shards mean another tree."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), "source", "lang"), "sharding-names")
    rows = stored(with_rank(with_rank(rows, "source"), "lang"), "sharding")
    dealt = kd_shards(rows.withColumn("log_size", F.log("size")), "doc_id", "size", ["source", "lang", "log_size"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
