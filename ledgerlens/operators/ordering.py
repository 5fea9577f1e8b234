"""Operators that need a global order, computed without a single-task window.

An unpartitioned window sends every row to one task.  These helpers instead cut
the order into ranges, total each range with a map-side-combined aggregate (a
table as small as the number of ranges), and finish inside each range:

* ``value_at_ranks`` finds exact order statistics by repeatedly histogramming
  the values inside a shrinking range;
* ``with_prefix_sums`` adds running totals over a sorted key, with equi-depth
  ranges taken from an approximate quantile sketch;
* ``global_positions`` numbers rows 0..n-1 by a uniformly distributed hash key;
* ``expand_counts`` turns (row, multiplicity) back into rows, splitting very
  large multiplicities over many tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


class StoredValues:
    """The non-NULL, non-NaN values of one column, stored once in the checkpoint
    folder, with their count and range; every later pass reads the stored copy."""

    def __init__(self, df: DataFrame, col: str):
        self.x = cut_lineage(df.select(F.col(col).alias("x")).filter(_finite(F.col("x"))))
        stats = self.x.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        self.n, self.lo, self.hi = int(stats["n"]), stats["lo"], stats["hi"]

    def at_ranks(self, ranks: list[int], *, bins: int = 4096, collect_rows: int = 50_000) -> list:
        if self.n == 0:
            return [None for _ in ranks]
        return [
            _select(self.x, min(max(int(r), 0), self.n - 1), self.lo, self.hi, self.n, bins, collect_rows)
            for r in ranks
        ]

    def quantile(self, q: float):
        """Linear interpolation between the two neighbouring order statistics, as
        NumPy's default method computes it."""
        if self.n == 0:
            return None
        h = (self.n - 1) * float(q)
        lo_rank, hi_rank = math.floor(h), math.ceil(h)
        values = self.at_ranks([lo_rank] if lo_rank == hi_rank else [lo_rank, hi_rank])
        x_lo, x_hi = float(values[0]), float(values[-1])
        return x_lo + (h - lo_rank) * (x_hi - x_lo)

    def share_at_least(self, t) -> float | None:
        if self.n == 0 or t is None:
            return None
        return self.x.filter(F.col("x") >= F.lit(t)).count() / self.n


def value_at_ranks(
    df: DataFrame, col: str, ranks: list[int], *, bins: int = 4096, collect_rows: int = 50_000
) -> list:
    """Exact values at 0-based ascending ranks among the non-NULL, non-NaN values
    of ``col``.  Each pass is one filtered scan with a grouped count of at most
    ``bins`` rows; once a range holds at most ``collect_rows`` rows its distinct
    values (with counts) are read and the rank is resolved exactly."""
    return StoredValues(df, col).at_ranks(ranks, bins=bins, collect_rows=collect_rows)


def _select(x: DataFrame, target: int, lo, hi, count: int, bins: int, collect_rows: int):
    below = 0
    while True:
        if lo == hi:
            return lo
        window = x.filter((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        if count <= collect_rows:
            return _walk(window.groupBy("x").count().orderBy("x").collect(), target - below)
        span = float(hi) - float(lo)
        if span <= 0.0:
            return _walk(window.groupBy("x").count().orderBy("x").collect(), target - below)
        b = F.least(
            F.floor((F.col("x").cast("double") - F.lit(float(lo))) / F.lit(span) * F.lit(bins)),
            F.lit(bins - 1),
        ).cast("long")
        hist = (
            window.groupBy(b.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .orderBy("b")
            .collect()
        )
        acc = below
        for row in hist:
            if acc + row["n"] > target:
                if row["lo"] == lo and row["hi"] == hi and row["n"] == count:
                    return _walk(window.groupBy("x").count().orderBy("x").collect(), target - below)
                lo, hi, count, below = row["lo"], row["hi"], int(row["n"]), acc
                break
            acc += row["n"]


def _walk(value_counts, target: int):
    acc = 0
    for value, n in value_counts:
        acc += n
        if acc > target:
            return value
    return value_counts[-1][0]


def interpolated_quantile(df: DataFrame, col: str, q: float):
    """The q-quantile of the non-NULL values with linear interpolation between the
    two neighbouring order statistics, as NumPy's default method computes it."""
    return StoredValues(df, col).quantile(q)


def with_prefix_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    *,
    descending: bool = False,
    ranges: int = 512,
    prefix: str = "cum_",
) -> DataFrame:
    """``df`` (one row per distinct ``order_col`` value) with inclusive running sums
    ``cum_<c>`` of each column in ``sum_cols`` along ``order_col``.  It is computed once and
    stored, since finding the ranges, their totals and the sums within each reads it.

    Equi-depth range bounds come from ``approxQuantile`` (a bounded list); range
    totals are a grouped sum; each range finishes with its own window."""
    df = cut_lineage(df)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(float(v) for v in df.approxQuantile(order_col, probs, 0.5 / ranges)))
    splits = [-float("inf")] + [b for b in bounds if math.isfinite(b)] + [float("inf")]
    tmp = df.withColumn("_pv", F.col(order_col).cast("double"))
    part = Bucketizer(splits=splits, inputCol="_pv", outputCol="_pr", handleInvalid="keep").transform(tmp)
    nr = len(splits) - 1
    part = part.withColumn("_pr", (F.lit(nr - 1) - F.col("_pr")) if descending else F.col("_pr")).withColumn(
        "_pr", F.col("_pr").cast("long")
    )
    totals = part.groupBy("_pr").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_pr").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pr", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    run = Window.partitionBy("_pr").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = part.join(F.broadcast(offsets), "_pr", "left").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(run)).alias(f"{prefix}{c}") for c in sum_cols],
    )
    return out


def hash_key(*cols: Column, seed: int = 0) -> Column:
    """A uniformly distributed 64-bit ordering key."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def global_positions(df: DataFrame, key: str, tiebreak: list[str], n_rows: int, *, rows_per_range: int = 1_000_000) -> DataFrame:
    """``df`` plus ``position``: 0-based row number ordered by (key, tiebreak), where
    ``key`` is a uniformly distributed long.  Ranges are fixed slices of the key
    space, so each holds about ``rows_per_range`` rows."""
    bits = min(20, max(0, math.ceil(math.log2(max(1, n_rows) / rows_per_range)))) if n_rows > rows_per_range else 0
    if bits == 0:
        rng = F.lit(0).cast("long")
    else:
        rng = F.shiftright(F.col(key), 64 - bits) + F.lit(2 ** (bits - 1))
    part = df.withColumn("_pr", rng)
    counts = part.groupBy("_pr").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pr", F.coalesce(F.sum("_n").over(Window.orderBy("_pr").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = Window.partitionBy("_pr").orderBy(F.col(key), *[F.col(c) for c in tiebreak])
    return (
        part.join(F.broadcast(offsets), "_pr", "left")
        .withColumn("position", (F.col("_off") + F.row_number().over(local) - 1).cast("long"))
        .drop("_pr", "_off")
    )


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy", *, chunk: int = 100_000) -> DataFrame:
    """One output row per unit of ``count_col``, numbered 0..count-1 in ``index_col``.

    A multiplicity above ``chunk`` is first cut into chunk records that are spread
    over all tasks, so no task expands more than ``chunk`` copies of one row."""
    cnt = F.col(count_col)
    small = df.filter(cnt <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(0).cast("long"), cnt.cast("long") - 1)))
    big = (
        df.filter(cnt > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((cnt - 1) / F.lit(chunk)).cast("long"))))
        .repartition(max(1, df.sparkSession.sparkContext.defaultParallelism))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    F.col("_chunk") * F.lit(chunk),
                    F.least(cnt.cast("long"), (F.col("_chunk") + 1) * F.lit(chunk)) - 1,
                )
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(big)
