"""Exact-quota stratified split and exact-size samples keyed on a seeded hash.

Rows are ordered within their class by a 64-bit hash of (seed, key); the test set
of a class is its q smallest hashes.  The q-th hash is found by
``value_at_ranks`` (histogram passes, no single-task sort), so the split is the
same however the data is partitioned and costs a few scans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.operators.ordering import value_at_ranks


def class_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: floor(t n_c / n) with t = ceil(share x n); the rows left
    over go one each to the classes with the largest fractional parts."""
    n = sum(counts.values())
    t = math.ceil(test_share * n - 1e-12)
    exact = {c: t * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:left]:
        quota[c] += 1
    return quota


def smallest_by_hash(df: DataFrame, hash_col: str, key: str, n: int) -> Column:
    """A condition true for exactly the ``n`` rows of ``df`` with the smallest
    (hash, key); ``key`` must be unique."""
    if n <= 0:
        return F.lit(False)
    (tau,) = value_at_ranks(df, hash_col, [n - 1])
    if tau is None:
        return F.lit(False)
    below = df.filter(F.col(hash_col) < F.lit(tau)).count()
    need = n - below
    ties = df.filter(F.col(hash_col) == F.lit(tau)).select(key).orderBy(key).limit(need).collect()
    last = ties[-1][0]
    return (F.col(hash_col) < F.lit(tau)) | ((F.col(hash_col) == F.lit(tau)) & (F.col(key) <= F.lit(last)))


def stratified_split(
    df: DataFrame, label: str = C.LABEL, key: str = C.TXN_ID, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """``df`` plus ``split``: 'test' for the exact quota of each class, else 'train'."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    counts = {r[0]: int(r[1]) for r in hashed.groupBy(label).count().collect()}
    quota = class_quotas(counts, test_share)
    is_test = F.lit(False)
    for cls, q in quota.items():
        members = hashed.filter(F.col(label) == F.lit(cls))
        is_test = is_test | ((F.col(label) == F.lit(cls)) & smallest_by_hash(members, "_h", key, q))
    return hashed.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h")
