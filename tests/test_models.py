import math

import numpy as np
import pytest

from ledgerlens import config as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import quality
from ledgerlens.operators.scoring import (
    Term,
    model_matrix,
    read_terms,
    score_rows,
)
from ledgerlens.operators.split import class_quotas, stratified_split


def _numpy_newton(x, y, w, l2=1.0):
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(x1.shape[1])
    pen = np.full(x1.shape[1], l2)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x1 @ beta))
        g = x1.T @ (w * (p - y)) + pen * beta
        h = (x1 * (w * p * (1 - p))[:, None]).T @ x1 + np.diag(pen)
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


TERMS = [
    Term(0, "intercept", None, -1.0, 0.0, 1.0, None),
    Term(1, "transaction_amt", None, 0.5, 100.0, 50.0, None),
    Term(2, "minutes_since_last_txn", None, -0.2, 10.0, 0.0, 999.0),
    Term(3, "rolling_avg_amt_prior_5txns", None, 0.1, 0.0, 2.0, None),
    Term(4, "amt_zscore_vs_customer_baseline", None, 0.3, 0.0, 1.0, None),
    Term(5, "card_type", "Amex", 0.7, 0.25, 0.5, None),
]


def test_term_scoring_by_hand(spark):
    rows = [("a", 150.0, None, None, None, "Amex"), ("b", 50.0, 20, 40.0, 1.0, "amex"), ("c", None, 5, 1.0, 0.0, None)]
    df = spark.createDataFrame(
        rows, "transaction_id string, transaction_amt double, minutes_since_last_txn bigint, "
        "rolling_avg_amt_prior_5txns double, amt_zscore_vs_customer_baseline double, card_type string",
    )
    out = {r["transaction_id"]: r for r in score_rows(df, TERMS, 0.5).collect()}

    def manual(amt, gap, prior, z, amex):
        e = [(amt - 100) / 50, (gap - 10) / 1, prior / 2, z, (amex - 0.25) / 0.5]
        zz = -1 + 0.5 * e[0] - 0.2 * e[1] + 0.1 * e[2] + 0.3 * e[3] + 0.7 * e[4]
        return 1 / (1 + math.exp(-zz))

    assert math.isclose(out["a"]["lr_fraud_score"], manual(150, 999, 150, 0, 1), rel_tol=1e-12)
    assert math.isclose(out["b"]["lr_fraud_score"], manual(50, 20, 40, 1, 0), rel_tol=1e-12)
    assert out["c"]["lr_fraud_score"] is None and out["c"]["lr_flagged"] == 0
    assert out["a"]["minutes_since_last_txn"] is None
    mm = {r["transaction_id"]: r["features"] for r in model_matrix(df, TERMS).collect()}
    assert len(mm["a"]) == 5 and mm["c"][0] is None


@pytest.fixture(scope="module")
def small_features(spark, small_dir):
    staged = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    return feat.build_features(quality.clean_rows(quality.tag_failures(staged))).cache()


def test_class_quotas():
    q = class_quotas({0: 970, 1: 31}, 0.3)
    assert sum(q.values()) == math.ceil(0.3 * 1001)
    assert q == {0: 291, 1: 10} or q == {0: 292, 1: 9}


def test_split_is_exact_and_partition_free(spark, small_features):
    a = stratified_split(small_features)
    b = stratified_split(small_features.repartition(7))
    n = small_features.count()
    got = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert got["test"] == math.ceil(0.3 * n)
    sa = {r[C.TXN_ID]: r["split"] for r in a.select(C.TXN_ID, "split").collect()}
    sb = {r[C.TXN_ID]: r["split"] for r in b.select(C.TXN_ID, "split").collect()}
    assert sa == sb
    counts = {r[C.LABEL]: r["count"] for r in small_features.groupBy(C.LABEL).count().collect()}
    quotas = class_quotas(counts, 0.3)
    per = {r[C.LABEL]: r["count"] for r in a.filter("split = 'test'").groupBy(C.LABEL).count().collect()}
    assert per == quotas


def test_collapsed_score_equals_explicit_elements(spark, small_dir, small_features):
    terms = read_terms(spark.read.parquet(f"{small_dir}/scoring_terms.parquet"))
    weights = [t.weight for t in terms if t.term != "intercept"]
    intercept = sum(t.weight for t in terms if t.term == "intercept")
    mm = {r[C.TXN_ID]: r["features"] for r in model_matrix(small_features, terms).collect()}
    scores = {r[C.TXN_ID]: r["lr_fraud_score"] for r in score_rows(small_features, terms).collect()}
    for tid, elems in mm.items():
        if any(e is None for e in elems):
            assert scores[tid] is None
            continue
        z = intercept + sum(w * e for w, e in zip(weights, elems))
        assert math.isclose(scores[tid], 1 / (1 + math.exp(-z)), rel_tol=1e-9, abs_tol=1e-12)
