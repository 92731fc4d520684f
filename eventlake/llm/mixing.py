"""Mix sources to target weights that change over the course of a training run.

Each source has a weight at the start and at the end of training, and a weight
in between on the line from one to the other.  The integral of that line is the
source's share of all words taken.  Its documents, in a random but repeatable
order, then meet its demand: a document whose words are used after a share y of
the source's words belongs at the time at which the integral has reached y.
Sorting all documents by that time gives the order of training.

A source is used up to ``most_passes`` times; what it can't deliver is shared
among the others by weight.  Where the last pass over a source ends within a
document, only that document's first words are taken, so each source is met to
the word.

Null texts have no words and are never taken.  Null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.text import count_words, with_running_total
from eventlake.session import stored

# Weights at the start and end, dealt to the sources in turn by name.  Their means are 5, 2 and 1: the sources with
# the highest weight grow in importance, those with the lowest fade.
SCHEDULE = ((4.0, 6.0), (2.0, 2.0), (1.5, 0.5))


def source_targets(sources: DataFrame, schedule=SCHEDULE, share: float = 1.5, most_passes: float = 2.0) -> DataFrame:
    """Add ``first_weight``, ``last_weight`` and ``target`` to one row a source (``source``, ``source_size``).

    Together the sources deliver ``share`` of all words.  A source's target is
    the lower of ``most_passes`` times its size and a level times its weight.
    With the sources sorted by the level at which they run dry, every prefix
    that is assumed dry gives a level for the others; the highest is the right
    one, as the words delivered grow ever more slowly with the level.
    """
    everything = Window.partitionBy()
    ramp = F.array(*(F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last")) for a, b in schedule))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    df = sources.withColumn("_ramp", ramp[turn % len(schedule)]).select(
        "*", F.col("_ramp.first").alias("first_weight"), F.col("_ramp.last").alias("last_weight")).drop("_ramp")
    df = df.withColumns({"_weight": (F.col("first_weight") + F.col("last_weight")) / 2,
                         "_most": F.col("source_size") * most_passes})
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    dry = F.sum("_most").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_most")
    wet = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("_level", (F.sum("source_size").over(everything) * share - dry) / wet)
    return df.withColumn("target", F.least(F.max("_level").over(everything) * F.col("_weight"), F.col("_most"))).drop(
        "_weight", "_most", "_level")


def mix(docs: DataFrame, schedule=SCHEDULE, share: float = 1.5, most_passes: float = 2.0) -> DataFrame:
    """One row a document (``doc_id``, ``text``, ``source``), in the order of training.

    ``taken`` counts the words used, over all passes; ``position`` is the time
    from 0 to 1 at which the document is first used, null if never; ``before``
    counts the words of its source that come before it in a pass.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mixing")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), schedule, share, most_passes)
    df = with_running_total(sizes, "source", "doc_id", "size", sizes.count(), "before").join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # The words taken are the first round(target) of the source's words, read over and over.
    goal, whole = F.round("target"), F.floor(F.round("target") / F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), goal - whole * F.col("source_size") - F.col("before")))
    taken = F.when(F.col("source_size") > 0, whole * F.col("size") + part).otherwise(0).cast("long")
    df = df.withColumn("taken", taken)
    return (df.withColumn("position", F.when(F.col("taken") > 0, _time(F.col("before") / F.col("target"))))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "position", "before", "first_weight", "last_weight")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def _time(y: Column) -> Column:
    """When a source has delivered the share ``y`` of its target.

    With a first weight a and a last weight b, the integral reaches the share y
    of its whole at y (a + b) / (a + sqrt(a^2 + (b^2 - a^2) y)).
    """
    a, b = F.col("first_weight"), F.col("last_weight")
    return F.when(y > 0, y * (a + b) / (a + F.sqrt(a * a + (b * b - a * a) * y))).otherwise(0.0)


def copies(mixed: DataFrame) -> DataFrame:
    """One row for each use of a whole document: ``doc_id``, ``position``.

    A last use of less than half of a document is left out, one of more counts as whole.
    """
    uses = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").where(uses > 0).withColumn("use", F.explode(F.sequence(F.lit(0), uses - 1))).select(
        "doc_id", _time(F.least(F.lit(1.0), (F.col("before") + F.col("use") * F.col("source_size")) / F.col("target"))).alias(
            "position"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, and when."""
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "position")
