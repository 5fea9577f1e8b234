"""Jobs over the project's tables, one function per report or published layer.

Every function takes a session and the folder holding the input tables
(``card_transactions``, ``bank_customers``, ``region_grants``,
``scoring_terms``), reads the stored layers of those tables or computes those
that are missing, and returns a DataFrame.  Only jobs that say that they write a
layer publish it in the lake.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import threshold_flag
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import features as feat
from ledgerlens.operators import mart as mt
from ledgerlens.operators import quality
from ledgerlens.operators.prep import class_weights, complete_rows, impute_model_inputs
from ledgerlens.operators.prep import standardization_stats as _std_stats
from ledgerlens.operators.scoring import model_matrix as _model_matrix
from ledgerlens.operators.skew import hot_keys, split_hot
from ledgerlens.plans.pipeline import GRANTS, PipelineRun

SCORE = "lr_fraud_score"
FLAG = "lr_flagged"
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


def _run(spark: SparkSession, data_dir: str, publish: bool = False) -> PipelineRun:
    return PipelineRun(spark, data_dir, publish=publish)


# --- quality gate ----------------------------------------------------------

def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables, checks that they add up to the staged
    rows, logs the per-reason counts and returns the quarantine."""
    run = _run(spark, data_dir, publish=True)
    run.report_reasons()
    return run.quarantine


def gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row reconciling the gate: staged, clean and quarantined rows."""
    run = _run(spark, data_dir)
    return quality.gate_counts(run.staged, run.clean, run.quarantine)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per failed rule, a row counting under every rule it fails, largest first."""
    return quality.reason_counts(_run(spark, data_dir).quarantine)


QUARANTINE_REASON_COUNTS_SQL = """
WITH r AS (
  SELECT 'duplicate_transaction_id' AS reason,
         CAST(COUNT(*) - COUNT(DISTINCT transaction_id) AS BIGINT) AS n FROM card_transactions
  UNION ALL
  SELECT 'null_merchant_category', CAST(COUNT(*) AS BIGINT) FROM card_transactions WHERE merchant_category IS NULL
  UNION ALL
  SELECT 'negative_transaction_amt', CAST(COUNT(*) AS BIGINT) FROM card_transactions WHERE transaction_amt < 0
)
SELECT reason, n FROM r WHERE n > 0 ORDER BY n DESC
"""


def quarantine_reason_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct reason list: the (row, reason) pairs it accounts for and its true row count."""
    return quality.reason_set_counts(_run(spark, data_dir).quarantine)


def duplicate_copies_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction ID delivered more than once, with copies, distinct versions and time spread."""
    return quality.duplicate_copies(_run(spark, data_dir).staged)


DUPLICATE_COPIES_AUDIT_SQL = """
WITH v AS (
  SELECT transaction_id, customer_id, product_line, transaction_dt, transaction_amt, card_type,
         merchant_category, merchant_region, customer_home_region, merchant_distance_miles, is_fraud,
         COUNT(*) AS k
  FROM card_transactions
  GROUP BY ALL
)
SELECT transaction_id, CAST(SUM(k) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS distinct_versions,
       MIN(transaction_dt) AS earliest_dt, MAX(transaction_dt) AS latest_dt
FROM v GROUP BY transaction_id HAVING SUM(k) > 1
"""


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and fraud rate of every layer from staging to the mart, for lineage reconciliation."""
    run = _run(spark, data_dir)
    layers = [
        ("stg_transactions", run.staged),
        ("dq_quarantine_transactions", run.quarantine),
        ("dq_clean_transactions", run.clean),
        ("features_transactions", run.features),
        ("fraud_mart", run.mart),
    ]
    out = None
    for name, df in layers:
        prof = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(C.LABEL).cast("double")).alias("fraud_rate"))
        prof = prof.select(F.lit(name).alias("layer"), "rows", "fraud_rate")
        out = prof if out is None else out.unionByName(prof)
    return out


# --- features ----------------------------------------------------------------

def build_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the features table."""
    return _run(spark, data_dir, publish=True).features


def feature_separation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud label: rows and the mean velocity, gap, late-night and out-of-region values,
    rounded half away from zero, to check that the features separate the classes."""
    f = _run(spark, data_dir).features
    return (
        f.groupBy(C.LABEL)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.round(F.avg("txns_last_1hr"), 3).alias("avg_txns_last_1hr"),
            F.round(F.avg("txns_last_24hr"), 3).alias("avg_txns_last_24hr"),
            F.round(F.avg("minutes_since_last_txn"), 1).alias("avg_minutes_since_last_txn"),
            F.round(F.avg("is_late_night"), 3).alias("pct_late_night"),
            F.round(F.avg("is_out_of_region"), 3).alias("pct_out_of_region"),
        )
        .orderBy(C.LABEL)
    )


MULTI_WINDOWS = {
    "txns_last_15min": 15 * 60,
    "txns_last_1hr": 3600,
    "txns_last_6hr": 6 * 3600,
    "txns_last_24hr": 86400,
    "txns_last_7d": 7 * 86400,
}


def velocity_counts_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing activity of every clean row over 15 minutes, 1 hour, 6 hours, 24 hours and
    7 days, same-time rows included; the house account takes the bucketed path."""
    clean = _run(spark, data_dir).clean
    counts = feat.customer_features(
        clean.select(C.TXN_ID, C.CUSTOMER_ID, C.TXN_DT, C.TXN_AMT),
        windows=MULTI_WINDOWS, sequence=False, zscore=False,
    )
    return counts.select(C.TXN_ID, C.CUSTOMER_ID, *MULTI_WINDOWS)


def customer_spend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: clean rows, mean and sample deviation of the amount, first and last time."""
    clean = _run(spark, data_dir).clean
    return clean.groupBy(C.CUSTOMER_ID).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.avg(C.TXN_AMT).alias("amt_mean"),
        F.stddev_samp(C.TXN_AMT).alias("amt_stddev"),
        F.min(C.TXN_DT).alias("first_dt"),
        F.max(C.TXN_DT).alias("last_dt"),
    )


def point_in_time_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend deviation of each clean row against the customer's earlier rows only, with the
    number of earlier rows; later arrivals never change it."""
    clean = _run(spark, data_dir).clean
    out = feat.customer_features(
        clean.select(C.TXN_ID, C.CUSTOMER_ID, C.TXN_DT, C.TXN_AMT),
        windows={}, sequence=False, zscore=False, point_in_time=True,
    )
    return out.select(C.TXN_ID, C.CUSTOMER_ID, feat.PIT_COUNT, feat.PIT_ZSCORE)


def impute_model_inputs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled history features: gap with the table maximum, prior mean with the row's
    own amount, z-score with 0."""
    filled = impute_model_inputs(_run(spark, data_dir).features)
    return filled.select(C.TXN_ID, feat.GAP, feat.PRIOR_MEAN, feat.ZSCORE)


def attach_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner lookup of each staged transaction's customer.  The customers with the
    most transactions are joined with their few customer rows alone, which Spark
    broadcasts, everything else through an ordinary join, so a house account holding a large
    share of rows never lands in one join task."""
    run = _run(spark, data_dir)
    txns = run.staged.select(C.TXN_ID, C.CUSTOMER_ID, C.TXN_DT, C.TXN_AMT)
    cust = run.customers.select(C.CUSTOMER_ID, "home_region", "product_line", "avg_txn_amt")
    hot = hot_keys(txns, C.CUSTOMER_ID, 100_000)
    if hot.isEmpty():
        out = txns.join(cust, C.CUSTOMER_ID)
    else:
        busy, others = split_hot(txns, C.CUSTOMER_ID, hot)
        few = cust.join(hot.select(C.CUSTOMER_ID), C.CUSTOMER_ID, "left_semi")
        out = others.join(cust, C.CUSTOMER_ID).unionByName(busy.join(few, C.CUSTOMER_ID))
    return out.select(C.TXN_ID, C.CUSTOMER_ID, C.TXN_DT, C.TXN_AMT, "home_region", "product_line", "avg_txn_amt")


ATTACH_CUSTOMER_PROFILE_SQL = """
SELECT t.transaction_id, t.customer_id, t.transaction_dt, t.transaction_amt,
       c.home_region, c.product_line, c.avg_txn_amt
FROM card_transactions t JOIN bank_customers c ON t.customer_id = c.customer_id
"""


# --- saved model -----------------------------------------------------------------

def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled model input vector of every feature row, laid out by the saved term table."""
    run = _run(spark, data_dir)
    return _model_matrix(run.features, run.terms)


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's score of every clean row and its flag at the mart threshold 0.90."""
    return _run(spark, data_dir).scored.select(C.TXN_ID, C.CUSTOMER_ID, C.LABEL, SCORE, FLAG)


def _predicted(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("prediction", threshold_flag(SCORE, threshold))


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = C.MART_THRESHOLD) -> DataFrame:
    """tn, fp, fn and tp of the saved model's flags at ``threshold`` (default 0.90)."""
    return ev.confusion_counts(_predicted(_run(spark, data_dir).scored, threshold))


def flag_metrics_at_threshold(spark: SparkSession, data_dir: str, threshold: float = C.MART_THRESHOLD) -> DataFrame:
    """Flag rate, precision, recall and F1 of the saved model at ``threshold``."""
    return ev.metrics_at_thresholds(_run(spark, data_dir).scored, [threshold], score=SCORE)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages at the 0.5 cutoff."""
    return ev.class_report(_predicted(_run(spark, data_dir).scored, C.EVAL_THRESHOLD))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the saved model's scores, ties entering together."""
    return ev.average_precision(_run(spark, data_dir).scored, score=SCORE)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate, precision, recall and F1 at the fixed list of sweep thresholds, in one pass."""
    return ev.metrics_at_thresholds(_run(spark, data_dir).scored, C.SWEEP_THRESHOLDS, score=SCORE)


def _rate_row(spark: SparkSession, target: float, t, rate) -> DataFrame:
    return spark.createDataFrame(
        [(float(target), None if t is None else float(t), None if rate is None else float(rate))],
        "target_rate double, threshold double, achieved_flag_rate double",
    )


def threshold_for_flag_rate(spark: SparkSession, data_dir: str, target_rate: float = 0.025) -> DataFrame:
    """The exact interpolated score cutoff that flags ``target_rate`` of the rows, and the
    share it actually flags."""
    scored = _run(spark, data_dir).scored
    t, rate = ev.threshold_for_rate(scored, target_rate, score=SCORE)
    return _rate_row(spark, target_rate, t, rate)


def approx_threshold_for_flag_rate(spark: SparkSession, data_dir: str, target_rate: float = 0.025) -> DataFrame:
    """A sketch-based cutoff for ``target_rate`` (rank error at most 1e-4 n) and the exact
    share it flags."""
    scored = _run(spark, data_dir).scored
    t, rate = ev.approx_threshold_for_rate(scored, target_rate, score=SCORE)
    return _rate_row(spark, target_rate, t, rate)


def operating_point_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at the 0.5 cutoff, the mart cutoff 0.90 and the cutoff matched to the fraud rate."""
    scored = _run(spark, data_dir).scored
    fraud_rate = scored.filter(F.col(SCORE).isNotNull()).agg(F.avg(F.col(C.LABEL).cast("double"))).first()[0]
    matched, _ = ev.threshold_for_rate(scored, fraud_rate or 0.0, score=SCORE)
    points = [("default_0.50", C.EVAL_THRESHOLD), ("mart_0.90", C.MART_THRESHOLD)]
    if matched is not None:
        points.append(("matched_fraud_rate", matched))
    return ev.metrics_at_thresholds(scored, [t for _, t in points], score=SCORE, names=[n for n, _ in points])


def cost_based_threshold(spark: SparkSession, data_dir: str, review_cost: float = 15.0) -> DataFrame:
    """The score cutoff minimising review cost per flagged row plus missed fraud amount."""
    return ev.cost_based_threshold(_run(spark, data_dir).scored, review_cost, score=SCORE)


# --- mart ----------------------------------------------------------------------------

def build_mart_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the mart scored by the saved model."""
    return _run(spark, data_dir, publish=True).mart


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged count and rate, fraud count and rate of the published mart."""
    return mt.summary(_run(spark, data_dir).mart)


def mart_measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measures per customer home region."""
    return mt.measures(_run(spark, data_dir).mart, ["customer_home_region"])


def mart_measures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measures per transaction date (NULL dates form one group)."""
    return mt.measures(_run(spark, data_dir).mart, ["transaction_date"])


def mart_measures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measures per hour of day (NULL hours form one group)."""
    return mt.measures(_run(spark, data_dir).mart, ["transaction_hour"])


def south_region_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart rows the static South-region role may see."""
    return mt.role_view(_run(spark, data_dir).mart, "South")


def south_role_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measures per product line computed from the South-region view only."""
    return mt.measures(mt.role_view(_run(spark, data_dir).mart, "South"), ["product_line"])


def _default_principal(grants: DataFrame) -> str | None:
    row = grants.agg(F.min("principal")).first()
    return row[0]


def principal_region_view(
    spark: SparkSession, data_dir: str, principal: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The mart rows one analyst may see through active region grants at ``as_of``; without
    a ``principal`` the alphabetically first one in the grant table is used."""
    run = _run(spark, data_dir)
    grants = run.table(GRANTS)
    who = principal if principal is not None else _default_principal(grants)
    return mt.principal_view(run.mart, grants, who, as_of)


def principal_visible_counts(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per analyst with an active grant: granted regions and the rows, fraud rows and flagged
    rows those regions expose."""
    run = _run(spark, data_dir)
    return mt.principal_counts(run.mart, run.table(GRANTS), as_of)


# --- model preparation ------------------------------------------------------------------

def standardization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every model input column over the complete feature rows."""
    f = _run(spark, data_dir).features
    rows = complete_rows(impute_model_inputs(f))
    return _std_stats(rows)


def class_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud label: rows and the balancing weight total / (2 x rows)."""
    return class_weights(_run(spark, data_dir).features)


QUANTILE_FEATURES = ["transaction_amt", "txns_last_24hr", "minutes_since_last_txn", "merchant_distance_miles"]


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per fraud label and feature from mergeable quantile
    sketches (rank error at most n / accuracy), with the exact non-NULL count."""
    f = _run(spark, data_dir).features
    long = f.select(
        C.LABEL, *[F.col(c).cast("double").alias(c) for c in QUANTILE_FEATURES]
    ).unpivot([C.LABEL], QUANTILE_FEATURES, "feature", "value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy(C.LABEL, "feature")
        .agg(F.count("value").alias("n"), q.alias("_q"))
        .select(
            C.LABEL, "feature", "n",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        )
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: rows, fraud and flagged rows, flag share, highest and mean score and the
    latest flagged time, from the saved-model mart."""
    return mt.customer_risk(_run(spark, data_dir).mart)


def flagged_review_queue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring flagged rows, the first list an analyst reviews."""
    return mt.review_queue(_run(spark, data_dir).mart, k)
