"""Joins and groupings when few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

HOT_ROWS = "_hot_rows"


def hot_keys(df: DataFrame, key: str, min_rows: int, *, sample_share: float = 0.01, seed: int = 17) -> DataFrame:
    """The values of ``key`` holding about ``min_rows`` rows or more, with their estimated
    number of rows in ``_hot_rows``, as a stored table.

    The estimate comes from a Bernoulli sample of ``sample_share`` of the rows, so
    the detection is one scan whose grouped count covers only the sampled rows;
    a key holding a large share of the data is found with near certainty.  A key
    that is missed takes the ordinary path, so results never depend on the detection.
    """
    share = min(1.0, max(sample_share, 0.0))
    sampled = df.select(key) if share >= 1.0 else df.select(key).sample(fraction=share, seed=seed)
    need = max(1, int(min_rows * share * 0.5)) if share < 1.0 else int(min_rows)
    counted = sampled.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    estimate = F.greatest(F.lit(int(min_rows)), (F.col("_n") / F.lit(share)).cast("long")).cast("long")
    return cut_lineage(counted.filter(F.col("_n") >= need).select(key, estimate.alias(HOT_ROWS)))


def split_hot(df: DataFrame, key: str, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of hot keys, and all others (NULL keys among them)."""
    keys = hot.select(key)
    return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df``, stored, as one side of a join: marked for broadcast only if it has at most
    ``max_rows`` rows.  Beyond that Spark joins by a shuffle and splits skewed partitions."""
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored
