"""Mixing sources to target weights.

Word counts per source give each source a repetition rate, target over size.  Every
document is emitted floor(rate) times, and once more if its seeded hash draw falls below
the fraction.  The cut on the draw is taken from the words drawn so far rather than from
the fraction itself: with long documents the plain fraction would miss the target by
several percent, while the cut meets it up to about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import uniform
from ledgerlens.llm.text import WORD, body
from ledgerlens.session import cut_lineage

BINS = 4096


def source_targets(sizes: DataFrame, *, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with a ``target`` per source.

    Sources take ``weights`` in turn, by code point with NULL last.  Together they
    receive ``share`` times all words in proportion to their weights; no target exceeds
    ``max_repeats`` times its source, and what that cuts off goes to the others by
    weight.  Sources are levelled in the order in which they fill up, so one running sum
    settles all of them.  The table has one short row per source.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(turn) - 1) % len(weights)))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(max_repeats))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / weight_left)
    # The level that holds is that of the first source which it does not fill.
    open_ = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    final = F.min(open_).over(everything)["level"]
    target = F.when(final.isNull(), F.col("cap")).otherwise(F.least("cap", final * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with ``size`` in words, ``source_size``, ``target`` and the number
    of ``copies`` the mix takes of it (0 or more).

    NULL and empty texts have size 0; a NULL source is a source of its own.  Equal ids
    draw alike.  The same seed gives the same mix on any partitioning.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(body(text_col), F.lit(WORD)).cast("long").alias("size"),
        uniform(seed, "mix", F.col(id_col)).alias("draw"),
    ))
    bin_of = F.floor(F.col("draw") * BINS).cast("int")
    binned = sized.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("words"))
    sources = binned.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights=weights, share=share, max_repeats=max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(rate)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )
    cuts = _cuts(binned, targets)
    # One short row per source: the join below broadcasts it unless sources abound.
    joined = sized.join(cuts, sized["source"].eqNullSafe(cuts["of"]), "left")
    return joined.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("whole") + (F.col("draw") < F.col("cut")).cast("long")).cast("long").alias("copies"),
    )


def _cuts(binned: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source the draw below which its documents get one more copy: the end of
    the bins whose words fit into what is still missing, and a share of the next bin."""
    t = targets.withColumnRenamed("source", "of")
    up_to = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = (
        binned.join(t, binned["source"].eqNullSafe(t["of"]))
        .withColumn("upto", F.sum("words").over(up_to))
        .withColumn("room", F.col("extra") - (F.col("upto") - F.col("words")))
    )
    part = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide("room", "words"), F.lit(1.0))))
    reached = F.when(F.col("room") > 0, (F.col("bin") + part) / BINS)
    return run.groupBy("of").agg(
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.first("whole").alias("whole"),
        F.coalesce(F.max(reached), F.lit(0.0)).alias("cut"),
    )


def emit(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns as given."""
    id_col = options.get("id_col", "doc_id")
    taken = mix(docs, **options).select(F.col(id_col).alias("_of"), F.col("copies").alias("_copies"))
    taken = taken.filter("_copies > 0").dropDuplicates(["_of"])
    rows = docs.join(taken, docs[id_col].eqNullSafe(taken["_of"]))
    return rows.select(docs["*"], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
