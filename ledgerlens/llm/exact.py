"""Exact deduplication by progressive refinement.

Documents are compared without their blanks.  Two documents can only be equal if they
have the same length; among those, only if they start alike; and only documents that
still share both are hashed in full.  Each step counts groups on a few bytes per
document, so texts are never shuffled unless the surviving groups outgrow a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import BLANKS, body, for_join


def normalised(text: str | Column) -> Column:
    """The text without blanks; NULL counts as empty."""
    return F.translate(body(text), BLANKS, "")


def copy_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", prefix: int = 128) -> DataFrame:
    """One row per group of two or more equal documents: ``digest`` (binary SHA-256 of
    the normalised text), ``keep_id`` and ``group_size``.

    The document with the longest original text stays, then the one with the smallest
    id.  Empty and NULL texts are equal to each other.  Rows that repeat an id count as
    copies.  An empty table has no groups.
    """
    bare = normalised(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        body(text_col).alias("original"),
        bare.alias("bare"),
        F.length(bare).alias("size"),
        F.xxhash64(F.substring(bare, 1, prefix)).alias("head"),
    )
    repeated = F.count(F.lit(1)) > 1
    lengths = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("size")
    heads = (
        rows.select("size", "head")
        .groupBy("size", "head")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .join(lengths, "size", "left_semi")
        .select("size", "head")
    )
    survivors = rows.join(for_join(heads), ["size", "head"], "left_semi")
    hashed = survivors.select("id", F.length("original").alias("chars"), F.unhex(F.sha2("bare", 256)).alias("digest"))
    # The largest (length, -id) pair names the document that stays; it is never NULL as a whole.
    best = F.max(F.struct(F.col("chars"), (-F.col("id")).alias("minus_id")))
    return (
        hashed.groupBy("digest")
        .agg((-best["minus_id"]).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)
    )


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the group it belongs to: id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Rows that repeat an id with an equal text are the same document and are marked alike.
    """
    groups = copy_groups(docs, id_col=id_col, text_col=text_col)
    rows = docs.select(F.col(id_col), F.unhex(F.sha2(normalised(text_col), 256)).alias("digest"))
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select(
        F.col(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col(id_col)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal documents, and all rows without a copy, with all their
    columns.  Rows are told apart by their text: an id may repeat, with the same text or
    with others, or be NULL.  Rows without a copy never leave the scan."""
    groups = for_join(copy_groups(docs, id_col=id_col, text_col=text_col).select(F.col("digest").alias("_digest")))
    digest = F.unhex(F.sha2(normalised(docs[text_col]), 256))
    single = docs.join(groups, digest == F.col("_digest"), "left_anti")
    copies = docs.select(
        digest.alias("_digest"),
        F.struct(F.length(body(docs[text_col])), -docs[id_col]).alias("_rank"),
        F.struct(*[docs[c] for c in docs.columns]).alias("_row"),
    )
    best = copies.join(groups, "_digest", "left_semi").groupBy("_digest").agg(F.max_by("_row", "_rank").alias("_row"))
    return single.union(best.select("_row.*"))
