import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import frame, txn
from ledgerlens import config as C
from ledgerlens.operators import quality

TIMES = [None, dt.datetime(2026, 6, 1, 10, 0), dt.datetime(2026, 6, 1, 10, 5), dt.datetime(2026, 6, 2, 0, 0)]

rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D"]),
        st.sampled_from(TIMES),
        st.sampled_from([None, -1.0, 0.0, 5.0]),
        st.sampled_from([None, "Grocery", "GROCERY"]),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_gate_laws_against_brute_force(spark, data):
    df = frame(spark, [txn(i, ts=t, amt=a, cat=c) for i, t, a, c in data])
    tagged = [(r, list(r["failure_reasons"])) for r in quality.tag_failures(df, hot_id_rows=2, hot_sample=1.0).collect()]
    assert len(tagged) == len(data)
    by_id = collections.defaultdict(list)
    for r, reasons in tagged:
        by_id[r["transaction_id"]].append((r, reasons))
        assert (C.RULE_NULL_CATEGORY in reasons) == (r["merchant_category"] is None)
        assert (C.RULE_NEGATIVE_AMOUNT in reasons) == (r["transaction_amt"] is not None and r["transaction_amt"] < 0)
        assert reasons == [x for x in C.RULES if x in reasons]
    for tid, items in by_id.items():
        firsts = [r for r, reasons in items if C.RULE_DUPLICATE not in reasons]
        assert len(firsts) == 1
        key = lambda r: (r["transaction_dt"] is None, r["transaction_dt"] or dt.datetime.min)
        assert key(firsts[0]) == min(key(r) for r, _ in items)
