"""Quality gate: rank copies of a transaction, test three rules, split clean rows
from quarantined ones and audit the result.

A row fails ``duplicate_transaction_id`` unless it is the first of its ID when the
ID's rows are ordered by time, NULL times last.  Equally timed copies are ordered
by a hash of their content and then by the content itself, so the choice never
prefers a valid or an invalid copy and does not depend on partitioning.

Where few IDs arrive more than once, only their rows are shuffled; the other rows stay
where they are.  Copies of one ID meet in one window partition.  An ID with a very large
number of copies never meets in one place: its first row is a minimum that every task
computes over its own copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.operators.skew import hot_keys, split_hot
from ledgerlens.session import cut_lineage

REASONS = "failure_reasons"
FEW_IDS = 1_000_000  # repeated IDs up to here are sent to every task


def _order_keys(columns: list[str], id_col: str, ts_col: str) -> list[Column]:
    rest = [c for c in columns if c not in (id_col, ts_col)]
    return (
        [F.col(ts_col).isNull().cast("int"), F.col(ts_col), F.xxhash64(*[F.col(c) for c in columns])]
        + [F.col(c) for c in rest]
    )


def split_repeated(staged: DataFrame, id_col: str, few: int = FEW_IDS) -> tuple[DataFrame, DataFrame | None]:
    """The rows whose ID (NULL counts as one) may occur again, stored, and all others.  With more
    than ``few`` such IDs nothing is split off, as finding their rows would cost a shuffle of its own.

    IDs are told apart by a hash, which costs far less to count than the texts.  Where two IDs
    share one, both count as repeated, so every copy of an ID is on the same side."""
    mark = F.xxhash64(F.col(id_col))
    ids = staged.groupBy(mark.alias("_id")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_id")
    ids = cut_lineage(ids)
    if ids.limit(few + 1).count() > few:
        return staged, None
    same = mark == F.col("_id")
    return cut_lineage(staged.join(F.broadcast(ids), same, "left_semi")), staged.join(F.broadcast(ids), same, "left_anti")


def _rank_hot(copies: DataFrame, id_col: str, keys: list[Column]) -> DataFrame:
    """Marks one row per hot ID as ``_first``.  The rows are numbered, so that identical ones
    differ, and stored, so that the numbers hold."""
    numbered = cut_lineage(copies.withColumn("_number", F.monotonically_increasing_id()))
    best = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate([*keys, F.col("_number")])])
    # Each task sends one row per ID, whatever its number of copies.
    winners = numbered.groupBy(id_col).agg(F.min(best).alias("_best"))
    winners = winners.select(F.col("_best")[f"_k{len(keys)}"].alias("_winner"))
    marked = numbered.join(winners, F.col("_number") == F.col("_winner"), "left")
    return marked.withColumn("_first", F.col("_winner").isNotNull()).drop("_number", "_winner")


def tag_failures(
    staged: DataFrame,
    *,
    id_col: str = C.TXN_ID,
    ts_col: str = C.TXN_DT,
    category_col: str = C.CATEGORY,
    amount_col: str = C.TXN_AMT,
    hot_id_rows: int = 200_000,
    hot_sample: float = 0.01,
) -> DataFrame:
    """Every staged row, unchanged, plus ``failure_reasons``: the names of the rules
    it fails, in rule order (an empty list for a clean row)."""
    columns = list(staged.columns)
    keys = _order_keys(columns, id_col, ts_col)
    repeated, single = split_repeated(staged, id_col)
    hot = hot_keys(repeated, id_col, hot_id_rows, sample_share=hot_sample)
    by_id = Window.partitionBy(id_col).orderBy(*keys)
    if hot.isEmpty():
        ranked = repeated.withColumn("_first", F.row_number().over(by_id) == 1)
    else:
        copies, others = split_hot(repeated, id_col, hot)
        ranked = others.withColumn("_first", F.row_number().over(by_id) == 1)
        ranked = ranked.unionByName(_rank_hot(copies, id_col, keys))
    if single is not None:
        ranked = ranked.unionByName(single.withColumn("_first", F.lit(True)))
    first = F.col("_first")

    reasons = F.array_compact(
        F.array(
            F.when(~first, F.lit(C.RULE_DUPLICATE)),
            F.when(F.col(category_col).isNull(), F.lit(C.RULE_NULL_CATEGORY)),
            F.when(F.coalesce(F.col(amount_col) < 0, F.lit(False)), F.lit(C.RULE_NEGATIVE_AMOUNT)),
        )
    )
    return ranked.select(*[F.col(c) for c in columns], reasons.alias(REASONS))


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Rows failing at least one rule, values unchanged, with their reasons."""
    return tagged.filter(F.size(REASONS) > 0)


def clean_rows(tagged: DataFrame) -> DataFrame:
    """The exact complement of the quarantine, with the input columns only."""
    return tagged.filter(F.size(REASONS) == 0).drop(REASONS)


def gate_counts(staged: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row reconciling the gate: total, clean and quarantined rows."""
    counts = [(staged.count(), clean.count(), quarantine.count())]
    return staged.sparkSession.createDataFrame(counts, "total_rows bigint, clean_rows bigint, quarantined_rows bigint")


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per failed rule, a row counting once under each rule it fails."""
    return (
        quarantine.select(F.explode(REASONS).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("reason"))
    )


def reason_set_counts(quarantine: DataFrame) -> DataFrame:
    """Per distinct reason list: the (row, reason) pairs it accounts for, as an audit
    that unnests before grouping would count them, and the true row count."""
    return quarantine.groupBy(REASONS).agg(
        F.sum(F.size(REASONS)).cast("long").alias("reason_pairs"),
        F.count(F.lit(1)).alias("quarantined_rows"),
    )


def duplicate_copies(staged: DataFrame, *, id_col: str = C.TXN_ID, ts_col: str = C.TXN_DT) -> DataFrame:
    """Every ID delivered more than once: copies, distinct versions and time spread.

    ``distinct_versions`` counts distinct whole rows (NULL equal to NULL, text
    compared exactly).  Identical copies are combined map-side by the first
    grouping, so even an ID with a huge number of copies costs little shuffle.
    """
    columns = list(staged.columns)
    repeated, _ = split_repeated(staged, id_col)
    versions = (
        repeated.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy(id_col)
        .agg(
            F.sum("_n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min(ts_col).alias("earliest_dt"),
            F.max(ts_col).alias("latest_dt"),
        )
        .filter(F.col("copies") > 1)
    )
