import collections
import math
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import at, frame, txn
from ledgerlens.operators import features as feat
from ledgerlens.operators import quality

# Hand-computed expectations: (id, 1h, 24h, gap, prior mean, z-score, late night).
EXPECTED = {
    "1": (0, 0, None, None, -1.3887, 1),
    "2": (1, 1, 59, 10.0, -0.9258, 1),
    "3": (3, 3, 1, 15.0, -0.4629, 0),
    "4": (3, 3, 0, 20.0, 0.0, 0),
    "5": (0, 4, 60, 25.0, 0.4629, 0),
    "6": (0, 3, 1380, 30.0, 0.9258, 0),
    "7": (1, 2, 0, 40.0, 1.3887, 0),
    "8": (0, 0, None, None, None, 0),
    "9": (0, 0, None, None, None, 0),
    "10": (1, 1, 30, 8.0, None, 0),
}


@pytest.fixture(scope="module")
def windows_table(spark):
    rows = [
        txn("1", "X", at(1, 4, 0, 0), 10.0),
        txn("2", "X", at(1, 4, 59, 59), 20.0),
        txn("3", "X", at(1, 5, 0, 0), 30.0),
        txn("4", "X", at(1, 5, 0, 0), 40.0),
        txn("5", "X", at(1, 6, 0, 1), 50.0),
        txn("6", "X", at(2, 5, 0, 0), 60.0),
        txn("7", "X", at(2, 5, 0, 1), 70.0),
        txn("8", "Y", at(1, 12, 0), 5.0),
        txn("9", "Z", at(1, 12, 0), 8.0),
        txn("10", "Z", at(1, 12, 30), 8.0),
    ]
    return frame(spark, rows)


def _close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("opts", [dict(hot_rows=None), dict(hot_rows=1, hot_sample=1.0, bucket_rows=3)])
def test_window_features_by_hand(windows_table, opts):
    out = {r["transaction_id"]: r for r in feat.build_features(windows_table, **opts).collect()}
    for tid, (h1, h24, gap, prior, z, late) in EXPECTED.items():
        r = out[tid]
        assert r["txns_last_1hr"] == h1, tid
        assert r["txns_last_24hr"] == h24, tid
        assert r["minutes_since_last_txn"] == gap, tid
        assert _close(r["rolling_avg_amt_prior_5txns"], prior), tid
        assert _close(r["amt_zscore_vs_customer_baseline"], z), tid
        assert r["is_late_night"] == late, tid


def _clean(spark, path):
    return quality.clean_rows(quality.tag_failures(spark.read.parquet(path)))


def test_bucketed_path_matches_window_path(spark, odd_dir):
    clean = _clean(spark, f"{odd_dir}/card_transactions.parquet").cache()
    cols = ["w15", "w1", "w24", "w7", feat.GAP, feat.PRIOR_MEAN, feat.ZSCORE, feat.PIT_COUNT, feat.PIT_ZSCORE]
    opts = dict(windows={"w15": 900, "w1": 3600, "w24": 86400, "w7": 7 * 86400}, point_in_time=True)
    plain = {r["transaction_id"]: r for r in feat.customer_features(clean, hot_rows=None, **opts).collect()}
    hot = {r["transaction_id"]: r for r in feat.customer_features(clean, hot_rows=50, hot_sample=1.0, bucket_rows=40, **opts).collect()}
    assert plain.keys() == hot.keys()
    for tid, a in plain.items():
        b = hot[tid]
        for c in cols:
            assert _close(a[c], b[c], 1e-9), (tid, c, a[c], b[c])


def test_features_match_a_loop_over_each_customer(spark, small_dir):
    clean = _clean(spark, f"{small_dir}/card_transactions.parquet")
    ours = {r["transaction_id"]: r for r in feat.build_features(clean).collect()}
    per = collections.defaultdict(list)
    for r in ours.values():
        per[r["customer_id"]].append(r)
    minute = lambda t: t.replace(second=0, microsecond=0)
    for rows in per.values():
        rows.sort(key=lambda r: (r["transaction_dt"] is None, r["transaction_dt"] or 0, r["transaction_id"]))
        amounts = [r["transaction_amt"] for r in rows if r["transaction_amt"] is not None]
        dev = statistics.stdev(amounts) if len(set(amounts)) > 1 else None
        for i, r in enumerate(rows):
            t, x = r["transaction_dt"], r["transaction_amt"]
            ages = [(t - o["transaction_dt"]).total_seconds() for o in rows if t and o["transaction_dt"]]
            for name, span in (("txns_last_1hr", 3600), ("txns_last_24hr", 86400)):
                assert r[name] == (sum(0 <= a <= span for a in ages) - 1 if t else None)
            gap = (minute(t) - minute(rows[i - 1]["transaction_dt"])).total_seconds() // 60 if t and i else None
            assert r[feat.GAP] == gap
            before = [o["transaction_amt"] for o in rows[max(0, i - 5) : i] if o["transaction_amt"] is not None]
            assert _close(r[feat.PRIOR_MEAN], statistics.fmean(before) if before else None, 1e-9)
            z = (x - statistics.fmean(amounts)) / dev if dev and x is not None else None
            assert _close(r[feat.ZSCORE], z, 1e-6)


@pytest.mark.parametrize("opts", [dict(hot_rows=None), dict(hot_rows=1, hot_sample=1.0, bucket_rows=2)])
def test_equal_earlier_amounts_have_no_deviation(spark, opts):
    amounts = [10.1, 10.1, 10.1, 500.0, 10.1]
    rows = [txn(str(i), "X", at(1, 3 + i, 0), a) for i, a in enumerate(amounts)]
    got = feat.customer_features(frame(spark, rows), windows={}, point_in_time=True, **opts).collect()
    scores = [r[feat.PIT_ZSCORE] for r in sorted(got, key=lambda r: r["transaction_id"])]
    assert scores[:4] == [None] * 4
    before = amounts[:4]
    assert _close(scores[4], (10.1 - statistics.fmean(before)) / statistics.stdev(before), 1e-9)


def test_no_stretch_outgrows_its_bound(spark):
    """One account with 40,000 rows within an hour, made up, and a quiet one."""
    busy = spark.range(40_000).selectExpr("'busy' AS who", "TIMESTAMP_NTZ'2026-06-01 10:00:00' + make_dt_interval(0, 0, 0, id * 0.09) AS t")
    quiet = spark.range(300).selectExpr("'quiet' AS who", "TIMESTAMP_NTZ'2026-06-01 00:00:00' + make_dt_interval(0, id) AS t")
    rows = busy.union(quiet)
    for bound in (200, 1000, 100_000):
        cuts = feat.time_cuts(rows, {"w": 3600}, "who", "t", bound)
        both = rows.union(rows.selectExpr("who", "t + INTERVAL '1:00:00.000001' HOUR TO SECOND"))
        sizes = both.join(cuts, "who").groupBy("who", feat.bucket_of(F.col("t")).alias("b")).count()
        assert sizes.agg(F.max("count")).first()[0] <= 1.2 * bound
        assert sizes.count() <= 2.5 * 80_600 / bound + 2


def test_cuts_stay_few_however_busy_an_account_is(spark):
    """An account's cuts travel with each of its rows, so more rows must not mean ever more cuts."""
    start = "TIMESTAMP_NTZ'2026-06-01 00:00:00'"
    rows = spark.range(5000).selectExpr("'busy' AS who", f"{start} + make_dt_interval(0, 0, id) AS t")
    cuts = feat.time_cuts(rows, {"w": 60}, "who", "t", bucket_rows=2).first()["_cuts"]
    assert 400 <= len(cuts) <= feat.MOST_CUTS
    sizes = rows.join(feat.time_cuts(rows, {"w": 60}, "who", "t", 2), "who").groupBy(feat.bucket_of(F.col("t"))).count()
    assert sizes.count() >= 400 and sizes.agg(F.max("count")).first()[0] <= 40


def test_velocity_windows_are_nested(spark, small_dir):
    clean = _clean(spark, f"{small_dir}/card_transactions.parquet")
    w = {"a": 900, "b": 3600, "c": 6 * 3600, "d": 86400, "e": 7 * 86400}
    rows = feat.customer_features(clean, windows=w, sequence=False, zscore=False, hot_rows=100, hot_sample=1.0).collect()
    for r in rows:
        vals = [r[k] for k in "abcde"]
        if r["transaction_dt"] is None:
            assert vals == [None] * 5
        else:
            assert vals == sorted(vals)
