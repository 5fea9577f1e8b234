"""Model jobs: fit and save the logistic model, split and evaluate on held-out
rows, compare with an isolation forest, and refit-and-publish the mart."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import ntz_literal, threshold_flag
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import iforest
from ledgerlens.operators.logistic import Expander, load_terms, prepare_design, terms_frame
from ledgerlens.operators.mart import mart_rows
from ledgerlens.operators.ordering import StoredValues
from ledgerlens.operators.prep import complete_rows, has_all_inputs, impute_model_inputs
from ledgerlens.operators.scoring import design_of, with_compact_inputs
from ledgerlens.operators.split import stratified_split
from ledgerlens.operators.wide_logistic import fit_term_table, score_with_table
from ledgerlens.plans.pipeline import PipelineRun
from ledgerlens.session import cut_lineage
from ledgerlens.sources.export import export_csv, has_line_breaks, read_csv_as_text
from ledgerlens.sources.tables import write_layer

SCORE = "lr_fraud_score"
TERM_COLUMNS = ["position", "term", "level", "weight", "center", "scale", "fill_value"]
DEFAULT_TIME_CUTOFF = _dt.datetime(2026, 6, 22, 0, 0, 0)


class ModelRun(PipelineRun):
    """A pipeline run with the modelling layers on top."""

    test_share = 0.3
    seed = 42

    @cached_property
    def bundle_path(self) -> str:
        """The term table of the model fitted on all feature rows, as a version of ``model_bundle``."""
        path = self.layer("model_bundle")
        fit_term_table(self.features).write.parquet(path)
        return path

    @cached_property
    def split(self) -> DataFrame:
        """The feature rows as ``train`` and ``test``, drawn by ``seed`` with ``test_share`` of each class.
        A row's hash decides, so the stored features are read again and not copied."""
        return stratified_split(self.features, test_share=self.test_share, seed=self.seed)

    @cached_property
    def holdout_terms(self) -> DataFrame:
        """Fitted on train rows; levels and gap fill from the whole feature table."""
        train = self.split.filter(F.col("split") == "train").drop("split")
        return cut_lineage(fit_term_table(train, levels_from=self.features, gap_from=self.features))

    @cached_property
    def test_scores(self) -> DataFrame:
        test = self.split.filter(F.col("split") == "test").drop("split")
        return cut_lineage(score_with_table(test, self.holdout_terms, C.EVAL_THRESHOLD, SCORE, "prediction"))

    @cached_property
    def forest_flags(self) -> DataFrame:
        """Isolation-forest scores and flags of all test rows, with scaling statistics
        from the train rows.  A row that lacks a model input has no score and no flag."""
        train_rows = self.split.filter(F.col("split") == "train").drop("split")
        _, terms, gap_value = prepare_design(train_rows, levels_from=self.features, gap_from=self.features)
        prepared = complete_rows(impute_model_inputs(self.split, gap_value))
        design = design_of(terms)
        expand = Expander(design)
        matrix = with_compact_inputs(prepared, design, gap_value)
        matrix = cut_lineage(matrix.select(C.TXN_ID, C.LABEL, "split", "_xnum", "_xcat"))
        train = matrix.filter(F.col("split") == "train")
        forest = iforest.grow_trees(train, C.TXN_ID, expand=expand)
        contamination = train.agg(F.avg(F.col(C.LABEL).cast("double"))).first()[0] or 0.0
        train_scores = iforest.score_rows(train, forest, expand=expand)
        cutoff = StoredValues(train_scores, "anomaly_score").quantile(1.0 - contamination)
        test = iforest.score_rows(matrix.filter(F.col("split") == "test"), forest, expand=expand)
        flagged = test.select(
            C.TXN_ID, C.LABEL, "anomaly_score",
            F.when(F.col("anomaly_score") > F.lit(cutoff), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_anomaly"),
        )
        incomplete = impute_model_inputs(self.split, gap_value).filter(F.col("split") == "test")
        incomplete = incomplete.filter(~has_all_inputs()).select(
            C.TXN_ID, C.LABEL, F.lit(None).cast("double").alias("anomaly_score"), F.lit(0).cast("int").alias("is_anomaly")
        )
        return cut_lineage(flagged.unionByName(incomplete))


def _run(spark: SparkSession, data_dir: str) -> ModelRun:
    return ModelRun(spark, data_dir)


def fit_fraud_model(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Fits the model, saves the bundle as the layer ``model_bundle`` and returns its term table."""
    run = ModelRun(spark, data_dir, lake, publish=True)
    return load_terms(spark, run.bundle_path).select(*TERM_COLUMNS).orderBy("position")


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the feature rows with the fitted terms, saves the bundle, reloads it from its
    files, and scores the same rows with the reloaded terms."""
    run = _run(spark, data_dir)
    fitted = cut_lineage(fit_term_table(run.features))
    path = run.layer("model_bundle")
    fitted.write.parquet(path)
    reloaded = load_terms(spark, path)
    before = score_with_table(run.features, fitted, score_col="score_before", flag_col=None)
    return score_with_table(before, reloaded, score_col="score_after", flag_col=None).select(
        C.TXN_ID, "score_before", "score_after"
    )


def build_fraud_mart(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Refits on all clean rows, saves the bundle, scores the same rows, writes the
    mart and its CSV export, and returns the mart."""
    run = ModelRun(spark, data_dir, lake, publish=True)
    mart = mart_rows(score_with_table(run.features, load_terms(spark, run.bundle_path)))
    path = write_layer(mart, run.lake, "fraud_mart")
    export_csv(spark.read.parquet(path), run.layer("exports/fraud_mart_csv"), single_file=False)
    return spark.read.parquet(path)


def stratified_holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """The split of the feature rows with exact class quotas, decided by the seed."""
    run = _run(spark, data_dir)
    run.test_share, run.seed = test_share, seed
    return run.split.select(C.TXN_ID, "split")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rate of the train and test sets."""
    return _run(spark, data_dir).split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(C.LABEL).cast("double")).alias("fraud_rate")
    )


def holdout_logistic_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the model fitted on the train split: average precision and
    confusion counts at 0.5 on the test split."""
    run = _run(spark, data_dir)
    test = run.split.filter(F.col("split") == "test")
    head = test.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(C.LABEL).cast("double")).alias("rate")).first()
    scored = run.test_scores.filter(F.col(SCORE).isNotNull())
    ap = ev.average_precision(scored, score=SCORE).first()["average_precision"]
    c = ev.confusion_counts(scored, pred="prediction").first()
    return spark.createDataFrame(
        [(head["n"], head["rate"], ap, c["tn"], c["fp"], c["fn"], c["tp"])],
        "test_rows bigint, test_fraud_rate double, average_precision double, tn bigint, fp bigint, fn bigint, tp bigint",
    )


def time_split_evaluation(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_TIME_CUTOFF) -> DataFrame:
    """Fit on rows before ``cutoff``, score the rows after it: average precision and precision
    and recall at 0.90, an evaluation without look-ahead across time."""
    run = _run(spark, data_dir)
    t = ntz_literal(cutoff)
    train = run.features.filter(F.col(C.TXN_DT) < t)
    test = run.features.filter(F.col(C.TXN_DT) >= t)
    scored = cut_lineage(score_with_table(test, fit_term_table(train), C.MART_THRESHOLD, SCORE, "prediction"))
    head = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(C.LABEL).cast("double")).alias("rate")).first()
    ap = ev.average_precision(scored, score=SCORE).first()["average_precision"]
    m = ev.binary_metrics(scored, pred="prediction").first()
    return spark.createDataFrame(
        [(train.count(), head["n"], head["rate"], ap, m["precision"], m["recall"])],
        "train_rows bigint, test_rows bigint, test_fraud_rate double, average_precision double, "
        "precision double, recall double",
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_TIME_CUTOFF, lake: str | None = None
) -> DataFrame:
    """Refits the model on rows before ``cutoff`` and compares it with the saved one on the
    complete rows from then on.

    The model with the higher average precision becomes the layer ``current_model``, which
    later runs load with ``PipelineRun(..., model="current_model")``; the saved one stays on a
    tie.  Both stay loadable as ``refitted_model`` and ``saved_model``."""
    run = ModelRun(spark, data_dir, lake)
    refitted = fit_term_table(run.features.filter(F.col(C.TXN_DT) < ntz_literal(cutoff)), version="refitted")
    models = {"refitted": cut_lineage(refitted), "saved": terms_frame(spark, run.terms, "saved")}
    scored = run.features.filter(F.col(C.TXN_DT) >= ntz_literal(cutoff)).dropna(subset=[C.TXN_AMT, "merchant_distance_miles"])
    for name, terms in models.items():
        scored = score_with_table(scored, terms, C.MART_THRESHOLD, f"{name}_score", f"{name}_flag")
    scored = cut_lineage(scored.select(C.LABEL, *[f"{name}_{what}" for name in models for what in ("score", "flag")]))
    rows = scored.count()
    precision = {n: ev.average_precision(scored, score=f"{n}_score").first()["average_precision"] for n in models}
    better = precision["refitted"] is not None and precision["refitted"] > (precision["saved"] or 0.0)
    report = []
    for name, terms in models.items():
        m = ev.binary_metrics(scored, pred=f"{name}_flag").first()
        promoted = better == (name == "refitted")
        report.append((name, rows, precision[name], m["precision"], m["recall"], int(promoted)))
        for layer in (f"{name}_model", *(["current_model"] if promoted else [])):
            write_layer(terms, run.lake, layer)
    return spark.createDataFrame(
        report,
        "model string, test_rows bigint, average_precision double, precision double, recall double, promoted bigint",
    )


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of the test rows and flags at the training fraud rate."""
    return _run(spark, data_dir).forest_flags.select(C.TXN_ID, "anomaly_score", "is_anomaly")


def _matched(run: ModelRun) -> DataFrame:
    spark = run.spark
    forest = run.forest_flags
    lr = run.test_scores
    # Both models are measured on all test rows, but only scored ones can be flagged.
    flagged = forest.agg(F.sum("is_anomaly")).first()[0] or 0
    scored = lr.agg(F.count(SCORE)).first()[0]
    t, _ = ev.threshold_for_rate(lr, min(1.0, flagged / max(scored, 1)), score=SCORE)
    lr_pred = lr.withColumn("prediction", threshold_flag(SCORE, t if t is not None else float("inf")))
    forest_m = ev.binary_metrics(forest.withColumn("prediction", F.col("is_anomaly")), pred="prediction")
    lr_m = ev.binary_metrics(lr_pred, pred="prediction")
    return forest_m.select(
        F.lit("isolation_forest").alias("model"), F.lit(None).cast("double").alias("threshold"), "*"
    ).unionByName(
        lr_m.select(F.lit("logistic_matched").alias("model"), F.lit(t).cast("double").alias("threshold"), "*")
    )


def matched_rate_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest flags against the logistic model cut to flag the same share of test rows."""
    return _matched(_run(spark, data_dir))


def compare_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation job's reports in one long table: held-out metrics of each
    model at its own operating point, the matched-rate comparison and the
    logistic threshold sweep."""
    run = _run(spark, data_dir)
    lr = run.test_scores
    own = ev.binary_metrics(lr, pred="prediction").select(
        F.lit("holdout").alias("report"), F.lit("logistic").alias("model"),
        F.lit(C.EVAL_THRESHOLD).alias("threshold"), "*",
    ).unionByName(
        ev.binary_metrics(run.forest_flags.withColumn("prediction", F.col("is_anomaly")), pred="prediction").select(
            F.lit("holdout").alias("report"), F.lit("isolation_forest").alias("model"),
            F.lit(None).cast("double").alias("threshold"), "*",
        )
    )
    matched = _matched(run).select(F.lit("matched_rate").alias("report"), "*")
    sweep = ev.metrics_at_thresholds(lr, C.SWEEP_THRESHOLDS, score=SCORE).select(
        F.lit("threshold_sweep").alias("report"), F.lit("logistic").alias("model"), "*"
    )
    cols = ["report", "model", "threshold", "flag_rate", "precision", "recall", "f1"]
    return own.select(*cols).unionByName(matched.select(*cols)).unionByName(sweep.select(*cols))


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the saved-model mart as one CSV file and reads it back as text."""
    run = PipelineRun(spark, data_dir, publish=True)
    path = export_csv(run.mart, run.layer("exports/fraud_mart_csv"), single_file=True)
    return read_csv_as_text(spark, path, C.MART_COLUMNS, multi_line=has_line_breaks(run.mart))
