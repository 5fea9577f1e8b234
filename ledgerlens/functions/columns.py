"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mismatch_flag(a: str | Column, b: str | Column) -> Column:
    """1 when both values are present and differ, else 0 (int)."""
    return F.when(_col(a) != _col(b), F.lit(1)).otherwise(F.lit(0)).cast("int")


def hour_flag(ts: str | Column, hours: Sequence[int]) -> Column:
    """1 when the hour of ``ts`` is one of ``hours``, else 0 (NULL time gives 0)."""
    return F.when(F.hour(_col(ts)).isin(list(hours)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(score: str | Column, threshold: float) -> Column:
    """1 when the score is at least the threshold; NULL or NaN scores give 0 (bigint)."""
    s = _col(score)
    return F.when(~F.isnan(s) & (s >= F.lit(float(threshold))), F.lit(1)).otherwise(F.lit(0)).cast("long")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def keyed_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of (seed, salt, cols): the same inputs give the same value on any
    partitioning, which makes every seeded draw below repeatable."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(c) for c in cols])


def uniform(seed: int, salt: str, *cols: str | Column) -> Column:
    """A draw from the open interval (0, 1) keyed on (seed, salt, cols)."""
    h53 = F.shiftrightunsigned(keyed_hash(seed, salt, *cols), 11).cast("double")
    return (h53 + F.lit(0.5)) / F.lit(float(2**53))


def choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Pick from ``values`` by comparing a uniform draw with cumulative weights."""
    total = float(sum(weights))
    expr = F.lit(values[-1])
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    for value, bound in reversed(list(zip(values[:-1], bounds))):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a datetime (or text), built from its text
    form so that no session or process time zone can shift it."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def content_keys(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for a row's content in ``columns``.  Hashes pass
    over NULLs, so the places of the NULLs are hashed as well."""
    content = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(seed), *content) for seed in (1, 2)]
