"""The logistic fit with its levels in tables, against the dense solver and the conditions of
an optimum."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import quality, wide_logistic
from ledgerlens.operators.scoring import read_terms, score_rows
from ledgerlens.session import cut_lineage


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/card_transactions.parquet")
    return cut_lineage(feat.build_features(quality.clean_rows(quality.tag_failures(staged))))


@pytest.fixture(scope="module")
def fitted(odd_features):
    return cut_lineage(wide_logistic.fit_term_table(odd_features))


def same(found, wanted, tol=1e-8):
    assert [(t.position, t.term, t.level) for t in found] == [(t.position, t.term, t.level) for t in wanted]
    for field in ("weight", "center", "scale"):
        assert np.allclose([getattr(t, field) for t in found], [getattr(t, field) for t in wanted], atol=tol, rtol=0)


def test_several_categories_take_turns(odd_features, fitted, monkeypatch):
    monkeypatch.setattr(wide_logistic, "FEW_LEVELS", 4)
    found = wide_logistic.fit_term_table(odd_features, tol=1e-6)
    same(read_terms(found), read_terms(fitted), 1e-3)


def test_scores_by_join(odd_features, fitted):
    wanted = score_rows(odd_features, read_terms(fitted)).select(C.TXN_ID, F.col("lr_fraud_score").alias("s"), F.col("lr_flagged").alias("f"))
    found = wide_logistic.score_with_table(odd_features, fitted)
    assert found.columns == [*odd_features.columns, "lr_fraud_score", "lr_flagged"]
    both = found.join(wanted, C.TXN_ID)
    assert both.count() == odd_features.count()
    apart = F.abs(F.col("lr_fraud_score") - F.col("s")) > 1e-12
    assert both.filter(apart | F.col("s").isNull() != F.col("lr_fraud_score").isNull()).count() == 0


def test_levels_without_fraud_take_few_passes(spark, monkeypatch):
    """Invented rows: a quarter of the levels has no fraud, so their optimum lies far out."""
    rows = spark.range(40_000).select(
        F.array(F.rand(1) * 2 - 1).alias("x"), (F.col("id") % 4 * F.rand(2) > 1.5).cast("double").alias("y"),
        F.lit(1.0).alias("w"), (F.col("id") % 40).alias("shop"),
    )
    share = 1 / 40
    levels = spark.range(40).select(
        F.col("id").alias("position"), F.lit("shop").alias("term"), F.lit((share * (1 - share)) ** 0.5 / 100).alias("scale")
    )
    passes, sums = [], wide_logistic._Fit._sums
    monkeypatch.setattr(wide_logistic._Fit, "_sums", lambda self, turn: passes.append(turn) or sums(self, turn))
    fit = wide_logistic._Fit(rows, levels, 1, 1.0)
    fit.run(50, 1e-13)
    assert len(passes) <= 9
    found = rows.join(fit.level_weights(), F.col("shop") == F.col("position"))
    p = 1 / (1 + F.exp(-(F.col("v") + F.col("x")[0] * float(fit.beta[1]) + float(fit.beta[0]))))
    pull = F.first("v") * (share * (1 - share) / 10_000)
    slopes = found.groupBy("shop").agg((F.sum(p - F.col("y")) + pull).alias("slope"))
    assert slopes.agg(F.max(F.abs("slope"))).first()[0] < 1e-8


def test_passes_read_blocks_of_rows(spark, monkeypatch):
    """Invented rows, some without a shop.  Packed and joined rows lead to the same fit."""
    rows = spark.range(30_000).select(
        F.array(F.rand(1) * 2 - 1).alias("x"), (F.rand(2) > 0.7).cast("double").alias("y"), F.lit(1.0).alias("w"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 30 + 2).alias("shop"), F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("kind"),
    )
    levels = spark.range(32).select(
        F.col("id").alias("position"), F.when(F.col("id") < 2, "kind").otherwise("shop").alias("term"), F.lit(0.2).alias("scale")
    )
    packed = wide_logistic._Fit(rows, levels, 1, 1.0)
    assert packed.rows.count() < 100
    monkeypatch.setattr(wide_logistic, "BROADCAST_LEVELS", 0)
    joined = wide_logistic._Fit(rows, levels, 1, 1.0)
    assert joined.rows.count() == 30_000
    for fit in (packed, joined):
        fit.run(50, 1e-13)
    assert np.allclose(packed.beta, joined.beta, atol=1e-9)
    weights = [[r["v"] for r in fit.level_weights().orderBy("position").collect()] for fit in (packed, joined)]
    assert len(weights[0]) == 32 and np.allclose(*weights, atol=1e-9)


def test_tens_of_thousands_of_levels(spark, small_dir):
    """Every third row gets a category of its own, invented from its id.  No dense solver
    takes that many columns, but the slope must vanish at the optimum, level by level."""
    staged = spark.read.parquet(f"{small_dir}/../sf0.01/card_transactions.parquet")
    features = feat.build_features(quality.clean_rows(quality.tag_failures(staged)))
    own = F.when(F.crc32(C.TXN_ID) % 3 == 0, F.col(C.TXN_ID)).otherwise(F.col(C.CATEGORY))
    features = cut_lineage(features.withColumn(C.CATEGORY, own))
    terms = cut_lineage(wide_logistic.fit_term_table(features, tol=1e-10))
    assert terms.count() > 15_000
    scored = wide_logistic.score_with_table(features, terms).filter("lr_fraud_score IS NOT NULL")
    n = {r[0]: r[1] for r in scored.groupBy(C.LABEL).count().collect()}
    weight = F.when(F.col(C.LABEL) == 1, sum(n.values()) / 2 / n[1]).otherwise(sum(n.values()) / 2 / n[0])
    slope = F.sum(weight * (F.col("lr_fraud_score") - F.col(C.LABEL)))
    assert abs(scored.agg(slope).first()[0]) < 1e-6
    by_level = scored.groupBy(F.col(C.CATEGORY).alias("level")).agg(slope.alias("slope"))
    pull = F.col("weight") * F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    left = by_level.join(terms.filter(F.col("term") == C.CATEGORY), "level").agg(F.max(F.abs(F.col("slope") + pull)), F.count("*")).first()
    assert left[0] < 1e-6 and left[1] > 15_000
