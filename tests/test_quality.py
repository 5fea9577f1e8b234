import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import at, frame, txn
from ledgerlens import config as C
from ledgerlens.operators import quality
from ledgerlens.plans.reports import DUPLICATE_COPIES_AUDIT_SQL

T10 = at(1, 10, 0)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        txn("A", ts=T10, amt=10.0, cat="Grocery"),
        txn("A", ts=T10, amt=10.0, cat="Grocery"),
        txn("B", ts=T10, amt=-5.0, cat=None),
        txn("C", ts=T10, amt=7.0, cat=None),
        txn("C", ts=T10, amt=7.0, cat="Travel"),
        txn("D", ts=T10, amt=None, cat="Travel"),
        txn("E", ts=T10, amt=0.0, cat="Travel"),
        txn("F", ts=None, amt=1.0, cat="Travel"),
        txn("F", ts=T10, amt=1.0, cat="Travel"),
    ]
    return frame(spark, rows)


def _by_id(tagged):
    out = collections.defaultdict(list)
    for r in tagged.collect():
        out[r["transaction_id"]].append((r, list(r["failure_reasons"])))
    return out


def test_gate_edge_cases(edge):
    tagged = quality.tag_failures(edge)
    by_id = _by_id(tagged)
    for tid, rows in by_id.items():
        assert sum(1 for _, reasons in rows if C.RULE_DUPLICATE not in reasons) == 1, tid
    assert [reasons for _, reasons in by_id["B"]] == [[C.RULE_NULL_CATEGORY, C.RULE_NEGATIVE_AMOUNT]]
    assert [reasons for _, reasons in by_id["D"]] == [[]]
    assert [reasons for _, reasons in by_id["E"]] == [[]]
    survivors = [r for r, reasons in by_id["F"] if not reasons]
    assert len(survivors) == 1 and survivors[0]["transaction_dt"] == T10
    c_reasons = sorted(tuple(reasons) for _, reasons in by_id["C"])
    assert c_reasons in (
        sorted([(C.RULE_NULL_CATEGORY,), (C.RULE_DUPLICATE,)]),
        sorted([(), (C.RULE_DUPLICATE, C.RULE_NULL_CATEGORY)]),
    )
    clean, quarantine = quality.clean_rows(tagged), quality.quarantine_rows(tagged)
    assert clean.count() + quarantine.count() == edge.count()
    assert clean.columns == edge.columns
    assert clean.groupBy("transaction_id").count().filter("count > 1").count() == 0


def test_reason_counts_and_sets(edge):
    q = quality.quarantine_rows(quality.tag_failures(edge))
    counts = {r["reason"]: r["n"] for r in quality.reason_counts(q).collect()}
    assert counts == {C.RULE_DUPLICATE: 3, C.RULE_NULL_CATEGORY: 2, C.RULE_NEGATIVE_AMOUNT: 1}
    ordered = [r["n"] for r in quality.reason_counts(q).collect()]
    assert ordered == sorted(ordered, reverse=True)
    sets = quality.reason_set_counts(q).collect()
    assert sum(r["reason_pairs"] for r in sets) == 6
    assert sum(r["quarantined_rows"] for r in sets) == q.count()
    pairs = {tuple(r["failure_reasons"]): r["reason_pairs"] for r in sets}
    assert pairs[(C.RULE_NULL_CATEGORY, C.RULE_NEGATIVE_AMOUNT)] == 2


def _multiset(tagged):
    return collections.Counter(
        tuple(r[c] for c in tagged.columns[:-1]) + (tuple(r["failure_reasons"]),) for r in tagged.collect()
    )


def test_split_hot_ids_match_plain_path(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/card_transactions.parquet")
    plain = quality.tag_failures(staged)
    split = quality.tag_failures(staged, hot_id_rows=2, hot_sample=1.0)
    assert _multiset(plain) == _multiset(split)


def test_only_repeated_ids_are_compared(spark, odd_dir):
    """Three rows without an ID, made up, count as copies of each other."""
    no_id = frame(spark, [txn(None, ts=T10, amt=a) for a in (1.0, 2.0, 2.0)])
    staged = spark.read.parquet(f"{odd_dir}/card_transactions.parquet").unionByName(no_id)
    repeated, single = quality.split_repeated(staged, "transaction_id")
    assert single.groupBy("transaction_id").count().filter("count > 1").isEmpty()
    assert repeated.groupBy("transaction_id").count().filter("count = 1").isEmpty()
    assert repeated.filter("transaction_id IS NULL").count() == 3
    assert single.count() + repeated.count() == staged.count()
    assert quality.split_repeated(staged, "transaction_id", few=1)[1] is None
    firsts = quality.tag_failures(staged).filter(~F.array_contains(quality.REASONS, C.RULE_DUPLICATE))
    assert firsts.filter("transaction_id IS NULL").count() == 1


def test_law_counts_on_odd_rows(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/card_transactions.parquet")
    q = quality.quarantine_rows(quality.tag_failures(staged))
    counts = {r["reason"]: r["n"] for r in quality.reason_counts(q).collect()}
    total = staged.count()
    distinct = staged.select("transaction_id").distinct().count()
    assert counts.get(C.RULE_DUPLICATE, 0) == total - distinct
    assert counts.get(C.RULE_NULL_CATEGORY, 0) == staged.filter(F.col("merchant_category").isNull()).count()
    assert counts.get(C.RULE_NEGATIVE_AMOUNT, 0) == staged.filter(F.col("transaction_amt") < 0).count()


def test_duplicate_copies_match_sql(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/card_transactions.parquet")
    ours = sorted(tuple(r) for r in quality.duplicate_copies(staged).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_transactions AS SELECT * FROM '{odd_dir}/card_transactions.parquet'")
    theirs = sorted(tuple(r) for r in con.execute(DUPLICATE_COPIES_AUDIT_SQL).fetchall())
    assert ours == theirs
