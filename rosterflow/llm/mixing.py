"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash.  A source takes every document a whole number
of times, and once more those whose hash lies under the source's threshold.
The threshold comes from sums of sizes by source and hash range: the range in
which the budget runs out is cut into finer ranges, twice, until single
documents are told apart.  Nothing is sorted and reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.words import WORD, whole_text
from rosterflow.session import materialize

LEVELS = 3
RANGE_BITS = 14


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``share`` times the total size by weight; none gets over ``most``
    times its own size, and what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limit in order of limit / weight.  With the first k
    # at their limit, the rest would share (total - limits) / weights; the
    # level of the final mix is the largest of these values.
    reached = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.sum("limit").over(reached) - F.col("limit")
    left = F.sum("weight").over(everything) - F.sum("weight").over(reached) + F.col("weight")
    total = F.sum("source_size").over(everything) * float(share)
    return (limits.withColumn("level", (total - before) / left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _sized(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with its source, size and hash."""
    return docs.select(
        F.struct(*docs.columns).alias("row"), "source",
        F.regexp_count(whole_text(F.col("text")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("hash"))


def _bucket(level: int) -> Column:
    """The hash range of a document at a level; 0 is the coarsest."""
    return F.shiftrightunsigned(F.col("hash"), 64 - RANGE_BITS * (level + 1)).bitwiseAND(F.lit((1 << RANGE_BITS) - 1))


def _copies(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each row as ``row`` with its size and the number of ``copies`` that the mix takes."""
    sized = _sized(docs)
    sizes = materialize(sized.select("source", "size", "hash"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = targets.select(
        F.col("source").alias("s"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("copies"))
    plan = materialize(plan.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")))

    # Per level: the range in which the budget runs out, and the budget left on entering it.
    within = F.lit(True)
    for level in range(LEVELS):
        found = (sizes.join(plan, F.col("source").eqNullSafe(F.col("s")) & within)
                 .groupBy("s", _bucket(level).alias("range")).agg(F.sum("size").alias("range_size"),
                                                                   F.first("budget").alias("budget")))
        upto = F.sum("range_size").over(Window.partitionBy("s").orderBy("range"))
        cut = (found.withColumn("upto", upto).where("upto > budget").groupBy("s")
               .agg(F.min(F.struct("range", (F.col("budget") - F.col("upto") + F.col("range_size")).alias("left"),
                                   "range_size")).alias("cut")))
        plan = materialize(
            plan.join(cut.withColumnRenamed("s", "cut_s"), F.col("s").eqNullSafe(F.col("cut_s")), "left")
            .withColumn(f"range{level}", F.coalesce(F.col("cut.range"), F.lit(1 << RANGE_BITS)))
            .withColumn("budget", F.coalesce(F.col("cut.left"), F.lit(0.0)))
            .withColumn("last_size", F.coalesce(F.col("cut.range_size"), F.lit(0))).drop("cut", "cut_s"))
        within = within & (_bucket(level) == F.col(f"range{level}"))

    # Below the cut at the first level where the ranges differ; the last range
    # itself is taken if that comes nearer to the budget.
    under = within & (F.col("budget") * 2 >= F.col("last_size"))
    for level in reversed(range(LEVELS)):
        edge = F.col(f"range{level}")
        under = (_bucket(level) < edge) | ((_bucket(level) == edge) & under)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select("row", "size", "source_size", "target", (F.col("copies") + under.cast("int")).alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    A document's size is its number of words (null: 0).  ``taken`` is its size
    times the number of copies in the mix, which is at most ``most`` rounded
    up.  A source's total comes within about half a document of its target.
    Null is a source of its own.  Rows with the same id, or without one, are
    taken together; empty tables give empty results.
    """
    return _copies(docs, weights, share, most).select(
        "row.doc_id", "row.source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def draw_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """The rows of the mix with all their columns; a document that is taken twice is there twice."""
    mixed = _copies(docs, weights, share, most).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
