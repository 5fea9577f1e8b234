import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.operators import mart as mt
from ledgerlens.sources import (
    SchemaMismatch,
    current_version,
    read_validated,
    write_layer,
)


@pytest.fixture(scope="module")
def tiny_mart(spark):
    rows = [
        ("t1", "South", 1, 1, dt.date(2026, 6, 1), 1),
        ("t2", "South", 0, 1, dt.date(2026, 6, 1), 2),
        ("t3", "West", 1, 0, dt.date(2026, 6, 2), 3),
        ("t4", "West", 0, 0, None, None),
        ("t5", "Midwest", 0, 0, dt.date(2026, 6, 2), 3),
    ]
    return spark.createDataFrame(
        rows, "transaction_id string, customer_home_region string, is_fraud bigint, lr_flagged bigint, "
        "transaction_date date, transaction_hour int",
    )


def test_measures_recompute_per_group(tiny_mart):
    got = {r["customer_home_region"]: r for r in mt.measures(tiny_mart, ["customer_home_region"]).collect()}
    assert got["South"]["rows"] == 2 and got["South"]["precision"] == 0.5 and got["South"]["recall"] == 1.0
    assert got["West"]["precision"] is None and got["West"]["recall"] == 0.0
    assert got["Midwest"]["recall"] is None
    by_day = {r["transaction_date"]: r["rows"] for r in mt.measures(tiny_mart, ["transaction_date"]).collect()}
    assert by_day[None] == 1 and sum(by_day.values()) == 5
    s = mt.summary(tiny_mart).first()
    assert (s["rows"], s["flagged"], s["fraud"]) == (5, 2, 2)


def test_principal_view_and_counts(spark, tiny_mart):
    t = lambda *a: dt.datetime(*a)
    grants = spark.createDataFrame(
        [
            (1, "a@bank.example", "RegionalAnalyst", "South", t(2026, 1, 1), None),
            (2, "a@bank.example", "RegionalAnalyst", "South", t(2026, 2, 1), None),
            (3, "a@bank.example", "Auditor", "West", t(2026, 1, 1), t(2026, 6, 30)),
            (4, "b@bank.example", "Auditor", "Pacific", t(2026, 1, 1), None),
            (5, "c@bank.example", "Auditor", "West", t(2026, 8, 1), None),
        ],
        C.GRANT_SCHEMA,
    )
    as_of = t(2026, 7, 1)
    view = mt.principal_view(tiny_mart, grants, "a@bank.example", as_of)
    assert sorted(r["transaction_id"] for r in view.collect()) == ["t1", "t2"]
    assert view.columns == tiny_mart.columns
    assert mt.principal_view(tiny_mart, grants, "c@bank.example", as_of).count() == 0
    counts = {r["principal"]: r for r in mt.principal_counts(tiny_mart, grants, as_of).collect()}
    assert set(counts) == {"a@bank.example", "b@bank.example"}
    assert (counts["a@bank.example"]["regions"], counts["a@bank.example"]["visible_rows"]) == (1, 2)
    assert (counts["b@bank.example"]["regions"], counts["b@bank.example"]["visible_rows"]) == (1, 0)


def test_failed_write_keeps_the_version_before(spark, tmp_path):
    lake = str(tmp_path)
    first = write_layer(spark.range(3), lake, "layer")
    with pytest.raises(Exception):
        write_layer(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), lake, "layer")
    assert current_version(spark, lake, "layer").endswith(first)
    second = write_layer(spark.range(4), lake, "layer")
    assert current_version(spark, lake, "layer").endswith(second) and spark.read.parquet(first).count() == 3


def test_schema_check_rejects_other_types(spark, small_dir, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("x", 1)], "transaction_id string, customer_id int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_validated(spark, path, C.TRANSACTION_SCHEMA)
    mixed = str(tmp_path / "mixed")
    good = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    good.write.parquet(f"{mixed}/a")
    good.withColumn("extra", F.lit(1)).write.parquet(f"{mixed}/b")
    assert read_validated(spark, f"{mixed}/a", C.TRANSACTION_SCHEMA).count() == good.count()
    with pytest.raises(SchemaMismatch):
        read_validated(spark, f"{mixed}/*", C.TRANSACTION_SCHEMA)
    short = str(tmp_path / "short")
    good.write.parquet(f"{short}/a")
    good.drop("merchant_distance_miles").write.parquet(f"{short}/b")
    with pytest.raises(SchemaMismatch):
        read_validated(spark, f"{short}/*", C.TRANSACTION_SCHEMA)


def test_customer_risk_and_review_queue_match_pandas(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    n = 300
    pdf = pd.DataFrame(
        {
            "transaction_id": [f"T{i:04d}" for i in range(n)],
            "customer_id": rng.choice(["H", "a", "b", "c"], n, p=[0.7, 0.1, 0.1, 0.1]),
            "transaction_dt": pd.Timestamp("2026-06-01") + pd.to_timedelta(rng.integers(0, 10_000, n), unit="m"),
            "transaction_amt": rng.random(n) * 100,
            "merchant_category": "Grocery",
            "customer_home_region": "South",
            "lr_fraud_score": np.round(rng.random(n), 2),
            "is_fraud": rng.integers(0, 2, n),
        }
    )
    pdf["lr_flagged"] = (pdf["lr_fraud_score"] >= 0.9).astype(int)
    mart = spark.createDataFrame(pdf).withColumn("transaction_dt", F.col("transaction_dt").cast("timestamp_ntz"))
    got = {r["customer_id"]: r for r in mt.customer_risk(mart).collect()}
    for cust, g in pdf.groupby("customer_id"):
        r = got[cust]
        assert r["rows"] == len(g) and r["flagged_rows"] == g["lr_flagged"].sum()
        assert math.isclose(r["max_score"], g["lr_fraud_score"].max())
    queue = [r["transaction_id"] for r in mt.review_queue(mart, 7).collect()]
    want = pdf[pdf.lr_flagged == 1].sort_values(["lr_fraud_score", "transaction_id"], ascending=[False, True])
    assert queue == list(want["transaction_id"].head(7))
