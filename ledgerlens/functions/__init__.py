"""Column builders shared by the operators: flags, safe ratios and seeded draws."""

from ledgerlens.functions.columns import (
    choice,
    content_keys,
    hour_flag,
    keyed_hash,
    mismatch_flag,
    ntz_literal,
    ratio_or_null,
    ratio_or_zero,
    threshold_flag,
    uniform,
)

__all__ = [
    "choice",
    "content_keys",
    "hour_flag",
    "keyed_hash",
    "mismatch_flag",
    "ntz_literal",
    "ratio_or_null",
    "ratio_or_zero",
    "threshold_flag",
    "uniform",
]
