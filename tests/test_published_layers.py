"""Jobs that publish layers: reruns, results on odd rows, and generated input."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.scoring import read_terms
from ledgerlens.plans import modeling
from ledgerlens.plans.pipeline import PipelineRun
from ledgerlens.sources import current_version


def test_forest_and_logistic_see_all_test_rows(spark, odd_dir, tmp_path):
    run = modeling.ModelRun(spark, odd_dir, str(tmp_path))
    test = run.split.filter("split = 'test'").count()
    flags = run.forest_flags.agg(F.count("*"), F.count("anomaly_score"), F.sum("is_anomaly")).first()
    assert flags[0] == test > flags[1]
    rate = {r["model"]: r["flag_rate"] for r in modeling._matched(run).collect()}
    assert rate["isolation_forest"] == pytest.approx(flags[2] / test)
    assert rate["logistic_matched"] >= rate["isolation_forest"] - 1 / test - 1e-12


def test_model_bundle_is_found_by_name(spark, small_dir, tmp_path):
    fitted = modeling.fit_fraud_model(spark, small_dir, str(tmp_path))
    stored = spark.read.parquet(current_version(spark, str(tmp_path), "model_bundle"))
    assert len(read_terms(stored)) == fitted.count()


def test_the_better_model_is_what_later_runs_load(spark, odd_dir, tmp_path):
    lake = str(tmp_path)
    report = {r["model"]: r for r in modeling.retrain_and_promote_model(spark, odd_dir, lake=lake).collect()}
    assert report.keys() == {"refitted", "saved"}
    assert report["refitted"]["test_rows"] == report["saved"]["test_rows"] > 0
    winner = "refitted" if report["refitted"]["average_precision"] > report["saved"]["average_precision"] else "saved"
    assert {n: r["promoted"] for n, r in report.items()} == {n: int(n == winner) for n in report}
    load = lambda name: PipelineRun(spark, odd_dir, lake, model=name).terms
    assert load("current_model") == load(f"{winner}_model")
    assert load("saved_model") == PipelineRun(spark, odd_dir, lake).terms != load("refitted_model")


def test_reports_publish_nothing(spark, small_dir, odd_dir, tmp_path):
    """A report over other tables leaves the lake alone; one over the same tables reads it."""
    lake = str(tmp_path)
    files = lambda: {p for p in tmp_path.rglob("*")}
    PipelineRun(spark, small_dir, lake, publish=True).mart
    before, rows = files(), spark.read.parquet(current_version(spark, lake, "fraud_mart")).count()
    assert PipelineRun(spark, odd_dir, lake).mart.count() != rows
    again = PipelineRun(spark, small_dir, lake)
    assert all(f.startswith(tmp_path.as_uri()) for f in again.mart.inputFiles())
    assert files() == before


def test_changed_input_is_computed_anew(spark, odd_dir, tmp_path):
    table, path = spark.read.parquet(f"{odd_dir}/card_transactions.parquet"), str(tmp_path / "in")
    counts = []
    for rows in (table, table.limit(50)):
        rows.write.mode("overwrite").parquet(path)
        run = PipelineRun(spark, odd_dir, str(tmp_path / "lake"), transactions_path=path)
        counts.append(run.clean.count() + run.quarantine.count())
    assert counts == [table.count(), 50]


def test_publishing_makes_a_known_layer_current(spark, small_dir, odd_dir, tmp_path):
    lake = str(tmp_path)
    counts = [PipelineRun(spark, d, lake, publish=True).clean.count() for d in (small_dir, odd_dir, small_dir)]
    assert counts[0] == counts[2] == spark.read.parquet(current_version(spark, lake, "dq_clean_transactions")).count()


def test_split_copies_no_features(spark, odd_dir, tmp_path):
    run = modeling.ModelRun(spark, odd_dir, str(tmp_path))
    assert set(run.split.inputFiles()) == set(run.features.inputFiles())
