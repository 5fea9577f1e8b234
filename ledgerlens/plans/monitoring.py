"""Jobs for those who watch the model at work: reviewers, auditors and model owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import review
from ledgerlens.plans.pipeline import PipelineRun


def explain_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each flagged transaction was flagged: what every model term added to its score."""
    run = PipelineRun(spark, data_dir)
    return review.explain_scores(run.scored.filter(F.col(review.FLAG) == 1), run.terms)


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's model inputs have moved from those the saved model was trained on."""
    run = PipelineRun(spark, data_dir)
    return review.input_drift(run.features, run.terms)


def customer_velocity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percentiles of each customer's transaction velocity, to follow busy accounts apart."""
    return review.velocity_percentiles(PipelineRun(spark, data_dir).features)


def fraud_incident_report(spark: SparkSession, data_dir: str, max_gap_minutes: int = 60) -> DataFrame:
    """Bursts of fraud on one customer, with the loss before the model first flagged one."""
    return review.fraud_incidents(PipelineRun(spark, data_dir).mart, max_gap_minutes)
