"""Per-customer history features of clean transactions.

Each customer's rows are ordered by time, ties by transaction ID, NULL times last.
The features are

* trailing counts: other rows of the customer with time in [t - d, t] for each
  window d, same-time rows included (NULL for a NULL time);
* ``minutes_since_last_txn``: whole-minute boundaries between the previous row's
  time and t (NULL on the first row and for a NULL time);
* ``rolling_avg_amt_prior_5txns``: mean amount of up to five preceding rows;
* ``amt_zscore_vs_customer_baseline``: deviation from the customer's mean over all
  of its rows, in sample standard deviations (NULL for no or zero spread);
* optionally a point-in-time z-score against earlier rows only.

Ordinary customers are computed with plain window functions over
``PARTITION BY customer``.  A hot customer (an account holding a large share of
all rows) would put all of its rows in one task, and sliding time frames
re-aggregate every row in the frame, so its cost grows with the square of its
size.  Hot customers therefore take a second path: rows are cut into
(customer, time bucket) partitions and every quantity becomes a prefix sum that
is the sum of per-bucket totals of earlier buckets (a small table) and a
running sum inside the bucket:

* count in [t - d, t] = #rows with time <= t  -  #rows with time < t - d, where
  the second term is the running count of "expiry" events placed at
  time + d + 1 microsecond;
* the previous row and the five prior rows come from the bucket itself plus the
  last five rows before the bucket, which are copied in as context rows;
* point-in-time statistics are prefix sums of count, sum and squares, taken
  around the customer's mean to keep them exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import hour_flag, mismatch_flag
from ledgerlens.operators.skew import hot_keys, split_hot
from ledgerlens.session import cut_lineage

GAP = "minutes_since_last_txn"
PRIOR_MEAN = "rolling_avg_amt_prior_5txns"
ZSCORE = "amt_zscore_vs_customer_baseline"
PIT_COUNT = "prior_txn_count"
PIT_ZSCORE = "amt_zscore_point_in_time"

_NULL_BUCKET = 2**62
_REAL, _CONTEXT = 0, -1


def _q(name: str) -> str:
    return f"`{name}`"


def _minute(ts: str) -> Column:
    return F.floor(F.unix_timestamp(F.col(ts)) / F.lit(60)).cast("long")


def _shifted(ts: str, seconds: int) -> Column:
    """ts + seconds + 1 microsecond, as the same zoneless timestamp type."""
    return F.col(ts) + F.expr(f"INTERVAL '{int(seconds)}.000001' SECOND")


def customer_features(
    df: DataFrame,
    *,
    windows: dict[str, int] | None = None,
    sequence: bool = True,
    zscore: bool = True,
    point_in_time: bool = False,
    entity: str = C.CUSTOMER_ID,
    ts: str = C.TXN_DT,
    key: str = C.TXN_ID,
    amount: str = C.TXN_AMT,
    hot_rows: int = 20_000,
    hot_sample: float = 0.01,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """``df`` with the requested history columns appended.

    ``key`` must be unique within an entity.  ``windows`` maps output column
    names to window lengths in seconds.  Entities with at least ``hot_rows`` rows
    (found from a ``hot_sample`` share of the rows) take
    the bucketed path described in the module docstring; both paths give the same
    values.
    """
    windows = dict(C.VELOCITY_WINDOWS if windows is None else windows)
    opts = dict(
        windows=windows, sequence=sequence, zscore=zscore, point_in_time=point_in_time,
        entity=entity, ts=ts, key=key, amount=amount,
    )
    hot = None if hot_rows is None else hot_keys(df, entity, hot_rows, sample_share=hot_sample)
    if hot is None or hot.isEmpty():
        return _windowed(df, **opts)
    busy, others = split_hot(df, entity, hot)
    cold_part = _windowed(others, **opts)
    # The bucketed plan reads its input several times; store the hot rows once
    # instead of filtering them out of the whole table on every read.
    hot_rows_df = cut_lineage(busy)
    hot_part = _bucketed(hot_rows_df, bucket_rows=bucket_rows, **opts)
    return cold_part.unionByName(hot_part)


def _windowed(df, *, windows, sequence, zscore, point_in_time, entity, ts, key, amount):
    by = Window.partitionBy(entity)
    seq = by.orderBy(F.col(ts).asc_nulls_last(), F.col(key).asc())
    timed = F.col(ts).isNotNull()
    ordered, counts, whole = {}, {}, {}
    if sequence:
        ordered[GAP] = F.when(timed, _minute(ts) - F.lag(_minute(ts)).over(seq)).cast("long")
        ordered[PRIOR_MEAN] = F.avg(F.col(amount)).over(seq.rowsBetween(-C.PRIOR_ROWS, -1))
    if point_in_time:
        before = seq.rowsBetween(Window.unboundedPreceding, -1)
        n_amt = F.count(F.col(amount)).over(before)
        # Equal amounts have no deviation, whatever rounding makes of it.
        varied = F.min(F.col(amount)).over(before) < F.max(F.col(amount)).over(before)
        dev = F.when(varied, F.nullif(F.stddev_samp(F.col(amount)).over(before), F.lit(0.0)))
        ordered[PIT_COUNT] = F.count(F.lit(1)).over(before).cast("long")
        ordered[PIT_ZSCORE] = F.when(n_amt >= 2, F.try_divide(F.col(amount) - F.avg(F.col(amount)).over(before), dev))
    for name, secs in windows.items():
        frame = (
            f"count({_q(ts)}) OVER (PARTITION BY {_q(entity)} ORDER BY {_q(ts)} NULLS LAST "
            f"RANGE BETWEEN INTERVAL '{int(secs)}' SECOND PRECEDING AND CURRENT ROW)"
        )
        counts[name] = F.when(timed, F.expr(frame) - 1).cast("long")
    if zscore:
        dev = F.nullif(F.stddev_samp(F.col(amount)).over(by), F.lit(0.0))
        whole[ZSCORE] = F.try_divide(F.col(amount) - F.avg(F.col(amount)).over(by), dev)
    # The longest order comes first, so that one sort serves all of them.
    out = df
    for columns in (ordered, counts, whole):
        out = out.withColumns(columns) if columns else out
    names = [*windows, *[c for c in (GAP, PRIOR_MEAN, ZSCORE, PIT_COUNT, PIT_ZSCORE) if c in ordered | whole]]
    return out.select(*df.columns, *names)


MOST_CUTS = 511  # an entity's cuts travel with its rows, so their number must not grow with them


def time_cuts(df: DataFrame, windows: dict[str, int], entity: str, ts: str, bucket_rows: int) -> DataFrame:
    """Per entity, the times ``_cuts`` at which its history is cut into stretches of about
    ``bucket_rows`` rows, however close together they are.  Rows that leave a window count
    as well, at the time they do.  Only rows of the same instant cannot be parted, and
    stretches grow longer where it would take more than ``MOST_CUTS`` of them."""
    times = F.array(F.col(ts), *[_shifted(ts, secs) for secs in windows.values()])
    times = df.filter(F.col(ts).isNotNull()).select(entity, F.explode(times).alias("_t"))
    most = times.groupBy(entity).count().agg(F.max("count")).first()[0] or 1
    bucket_rows = max(bucket_rows, -(-most // (MOST_CUTS + 1)))
    parts = -(-most // bucket_rows)
    if parts == 1:
        return df.select(entity).distinct().withColumn("_cuts", F.array().cast(f"array<{df.schema[ts].dataType.simpleString()}>"))
    shares = [k / parts for k in range(1, parts)]
    found = times.groupBy(entity).agg(
        F.percentile_approx("_t", shares, max(10_000, 20 * parts)).alias("_cuts"), F.count(F.lit(1)).alias("_n")
    )
    # Smaller entities need fewer cuts, so that all cuts together stay few.
    every = F.floor(F.lit(parts) / F.ceil(F.col("_n") / bucket_rows))
    return found.select(entity, F.array_distinct(F.filter("_cuts", lambda _, i: (i + 1) % every == 0)).alias("_cuts"))


def bucket_of(time: Column) -> Column:
    """The number of ``_cuts`` up to a time, found by halving."""
    halves = F.array(*[F.lit(2**i) for i in reversed(range(MOST_CUTS.bit_length()))])
    passed = F.aggregate(
        halves, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= time, at + step).otherwise(at)
    )
    return F.when(time.isNotNull(), passed).otherwise(F.lit(_NULL_BUCKET)).cast("long")


def _bucketed(df, *, windows, sequence, zscore, point_in_time, entity, ts, key, amount, bucket_rows):
    columns = list(df.columns)
    # One time for every bucket_rows rows, so the table stays small.
    cuts = F.broadcast(cut_lineage(time_cuts(df, windows, entity, ts, bucket_rows)))
    placed = df.join(cuts, entity, "left")
    base = placed.withColumn("_b", bucket_of(F.col(ts))).drop("_cuts")
    kinds = {name: i + 1 for i, name in enumerate(windows)}

    parts = [base.withColumn("_kind", F.lit(_REAL))]
    for name, secs in windows.items():
        parts.append(
            placed.filter(F.col(ts).isNotNull()).select(
                F.col(entity), _shifted(ts, secs).alias(ts), F.lit(kinds[name]).alias("_kind"), "_cuts"
            ).withColumn("_b", bucket_of(F.col(ts))).drop("_cuts")
        )
    if sequence:
        parts.append(_context_rows(base, entity=entity, ts=ts, key=key, amount=amount))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p, allowMissingColumns=True)

    stats = None
    if zscore or point_in_time:
        stats = base.groupBy(entity).agg(
            F.avg(F.col(amount)).alias("_mean"), F.stddev_samp(F.col(amount)).alias("_sd")
        )
        stream = stream.join(F.broadcast(stats), entity, "left")

    is_real = F.col("_kind") == F.lit(_REAL)
    real_amt = F.when(is_real, F.col(amount))
    centred = real_amt - F.col("_mean") if stats is not None else None

    # Per-bucket totals, then exclusive prefix sums over each entity's buckets.
    totals = [F.sum(F.when(is_real, 1).otherwise(0)).alias("_n_real")]
    totals += [F.sum(F.when(F.col("_kind") == k, 1).otherwise(0)).alias(f"_n_{k}") for k in kinds.values()]
    if point_in_time:
        totals += [
            F.count(centred).alias("_n_amt"),
            F.sum(centred).alias("_s_amt"),
            F.sum(centred * centred).alias("_q_amt"),
            F.min(real_amt).alias("_least"),
            F.max(real_amt).alias("_most"),
        ]
    agg = stream.filter(F.col("_kind") >= 0).groupBy(entity, "_b").agg(*totals)
    earlier = Window.partitionBy(entity).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [c for c in agg.columns if c.startswith("_n_") or c.startswith("_s_") or c.startswith("_q_")]
    offsets = agg.select(
        entity, "_b", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_o{c}") for c in offset_cols],
        *([F.min("_least").over(earlier).alias("_o_least"), F.max("_most").over(earlier).alias("_o_most")]
          if point_in_time else []),
    )

    in_bucket = Window.partitionBy(entity, "_b")
    by_time = in_bucket.orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_order = in_bucket.orderBy(
        (F.col("_kind") > 0).cast("int"), F.col(ts).asc_nulls_last(), F.col(key).asc()
    )
    local = [F.sum(F.when(is_real, 1).otherwise(0)).over(by_time).alias("_l_real")]
    local += [F.sum(F.when(F.col("_kind") == k, 1).otherwise(0)).over(by_time).alias(f"_l_{k}") for k in kinds.values()]
    if sequence:
        local.append(F.lag(_minute(ts)).over(by_order).alias("_prev_minute"))
        local.append(F.avg(F.col(amount)).over(by_order.rowsBetween(-C.PRIOR_ROWS, -1)).alias("_prior"))
    if point_in_time:
        before = by_order.rowsBetween(Window.unboundedPreceding, -1)
        local += [
            F.count(F.when(is_real, F.lit(1))).over(before).alias("_l_rows"),
            F.count(centred).over(before).alias("_l_n_amt"),
            F.coalesce(F.sum(centred).over(before), F.lit(0.0)).alias("_l_s_amt"),
            F.coalesce(F.sum(centred * centred).over(before), F.lit(0.0)).alias("_l_q_amt"),
            F.min(real_amt).over(before).alias("_l_least"),
            F.max(real_amt).over(before).alias("_l_most"),
        ]
    rows = stream.select("*", *local).filter(is_real).join(offsets, [entity, "_b"], "left")

    timed = F.col(ts).isNotNull()
    out = []
    for name, k in kinds.items():
        n = (F.col("_o_n_real") + F.col("_l_real")) - (F.col(f"_o_n_{k}") + F.col(f"_l_{k}")) - 1
        out.append(F.when(timed, n).cast("long").alias(name))
    if sequence:
        out.append(F.when(timed, _minute(ts) - F.col("_prev_minute")).cast("long").alias(GAP))
        out.append(F.col("_prior").alias(PRIOR_MEAN))
    if zscore:
        out.append(
            F.try_divide(F.col(amount) - F.col("_mean"), F.nullif(F.col("_sd"), F.lit(0.0))).alias(ZSCORE)
        )
    if point_in_time:
        n = F.col("_o_n_amt") + F.col("_l_n_amt")
        s = F.col("_o_s_amt") + F.col("_l_s_amt")
        q = F.col("_o_q_amt") + F.col("_l_q_amt")
        mean = F.col("_mean") + s / n
        var = F.greatest((q - s * s / n) / (n - 1), F.lit(0.0))
        # Spark's least and greatest skip NULLs, so either side may have no earlier row.
        varied = F.least("_o_least", "_l_least") < F.greatest("_o_most", "_l_most")
        out.append((F.col("_o_n_real") + F.col("_l_rows")).cast("long").alias(PIT_COUNT))
        out.append(
            F.when((n >= 2) & varied, F.try_divide(F.col(amount) - mean, F.nullif(F.sqrt(var), F.lit(0.0)))).alias(PIT_ZSCORE)
        )
    return rows.select(*[F.col(c) for c in columns], *out)


def _context_rows(base: DataFrame, *, entity, ts, key, amount) -> DataFrame:
    """For every non-empty bucket, copies of the last five rows before it."""
    from_end = Window.partitionBy(entity, "_b").orderBy(F.col(ts).desc_nulls_first(), F.col(key).desc())
    tails = (
        base.select(entity, "_b", ts, key, amount)
        .withColumn("_r", F.row_number().over(from_end))
        .filter(F.col("_r") <= C.PRIOR_ROWS)
    )
    along = Window.partitionBy(entity).orderBy("_b", F.col(ts).asc_nulls_last(), F.col(key).asc())
    tails = tails.select(
        "*", *[F.lead("_b", d).over(along).alias(f"_next{d}") for d in range(1, C.PRIOR_ROWS + 1)]
    )
    leads = [F.col("_b")] + [F.col(f"_next{d}") for d in range(1, C.PRIOR_ROWS + 1)]
    # A tail row is context for each of the next buckets that starts within five rows after it.
    targets = F.array_compact(
        F.array(*[F.when(leads[d] != leads[d - 1], leads[d]) for d in range(1, C.PRIOR_ROWS + 1)])
    )
    return tails.select(
        entity, F.explode(targets).alias("_b"), ts, key, amount, F.lit(_CONTEXT).alias("_kind")
    )


def build_features(clean: DataFrame, **opts) -> DataFrame:
    """The features table: every clean row, its 11 columns, then the seven features."""
    feats = customer_features(clean, windows=C.VELOCITY_WINDOWS, sequence=True, zscore=True, **opts)
    flags = [
        mismatch_flag("merchant_region", "customer_home_region").alias("is_out_of_region"),
        hour_flag(C.TXN_DT, C.LATE_NIGHT_HOURS).alias("is_late_night"),
    ]
    base = [c for c in feats.columns if c in C.TRANSACTION_COLUMNS]
    return feats.select(
        *base, "txns_last_1hr", "txns_last_24hr", GAP, PRIOR_MEAN, ZSCORE, *flags
    )
