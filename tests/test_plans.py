import contextlib
import io
import re

from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import quality
from ledgerlens.operators.scoring import read_terms, score_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _exchanges(text: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)


def test_window_features_share_one_exchange(spark, small_dir):
    clean = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    df = feat.build_features(clean, hot_rows=None)
    text = plan(df)
    parts = _exchanges(text)
    assert len(parts) == 1 and parts[0].startswith("customer_id")
    assert not any(node in text for node in PYTHON_NODES)


def test_gate_is_one_exchange_on_the_id(spark, small_dir):
    staged = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    text = plan(quality.tag_failures(staged, hot_id_rows=10**9))
    parts = _exchanges(text)
    assert len(parts) == 1 and parts[0].startswith("transaction_id")


def test_scoring_stays_in_the_jvm(spark, small_dir):
    staged = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    terms = read_terms(spark.read.parquet(f"{small_dir}/scoring_terms.parquet"))
    f = feat.build_features(quality.clean_rows(quality.tag_failures(staged)), hot_rows=None)
    text = plan(score_rows(f, terms))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = (
        spark.read.parquet(f"{small_dir}/card_transactions.parquet")
        .filter(F.col("customer_home_region") == "South")
        .select(C.TXN_ID, C.TXN_AMT)
    )
    text = plan(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {C.TXN_ID, C.TXN_AMT, "customer_home_region"}
    assert "PushedFilters: [IsNotNull(customer_home_region), EqualTo(customer_home_region,South)]" in text


def test_window_features_share_one_sort(spark, small_dir):
    clean = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    text = plan(feat.build_features(clean, hot_rows=None))
    assert len(re.findall(r"^\(\d+\) Sort\b", text, re.M)) == 1


def test_repeated_rows_are_stored(spark, small_dir):
    """The gate reads them for both of its tables, and must not look for them again."""
    staged = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    repeated, single = quality.split_repeated(staged, C.TXN_ID)
    assert "Scan parquet" not in plan(repeated) and "Scan parquet" in plan(single)
