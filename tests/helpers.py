import datetime as dt

from ledgerlens import config as C


def txn(tid, cust="X", ts=None, amt=10.0, cat="Grocery", region="South", home="South", fraud=0,
        card="Amex", product="Credit Card", dist=0.0):
    """A transaction row in stored column order."""
    return (tid, cust, product, ts, amt, card, cat, region, home, dist, fraud)


def frame(spark, rows):
    return spark.createDataFrame(rows, C.TRANSACTION_SCHEMA)


def at(day, h, m, s=0):
    return dt.datetime(2026, 6, day, h, m, s)
