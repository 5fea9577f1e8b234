import math

import numpy as np
import pandas as pd
import pytest
from ledgerlens.operators.ordering import interpolated_quantile, value_at_ranks, with_prefix_sums

# (score, label) pairs whose metrics were worked out by hand.
PAIRS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(PAIRS, "score double, is_fraud bigint")


def test_value_at_ranks_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25), rng.integers(0, 5, 1000).astype(float)])
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    ranks = [0, 1, 2999, 3000, 4321, 5999]
    got = value_at_ranks(df, "x", ranks, bins=16, collect_rows=200)
    want = np.sort(values)[ranks]
    assert np.allclose(got, want)
    for q in (0.0, 0.025, 0.5, 0.975, 1.0):
        assert math.isclose(interpolated_quantile(df, "x", q), float(np.quantile(values, q)), abs_tol=1e-12)


def test_prefix_sums_match_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"s": np.unique(rng.random(2000)), "n": 1})
    pdf["n"] = rng.integers(1, 5, len(pdf))
    df = spark.createDataFrame(pdf)
    got = with_prefix_sums(df, "s", ["n"], descending=True, ranges=8).toPandas().sort_values("s", ascending=False)
    want = pdf.sort_values("s", ascending=False)["n"].cumsum().to_numpy()
    assert (got["cum_n"].to_numpy() == want).all()
