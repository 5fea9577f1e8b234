"""The scored mart and what a dashboard computes over it: measures under any
grouping, and role- or grant-scoped row filters applied before aggregation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import ntz_literal, ratio_or_null


def calendar_parts(df: DataFrame, ts: str = C.TXN_DT) -> DataFrame:
    """Adds ``transaction_date`` and ``transaction_hour`` (NULL for a NULL time)."""
    return df.withColumns({"transaction_date": F.to_date(F.col(ts)), "transaction_hour": F.hour(F.col(ts)).cast("int")})


def mart_rows(scored: DataFrame) -> DataFrame:
    """The 19 published mart columns of scored feature rows."""
    return calendar_parts(scored).select(*C.MART_COLUMNS)


def measures(mart: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per group: rows, fraud_rate, flag_rate, and precision and recall of the flags
    (NULL for an empty denominator), each recomputed from the group's own rows."""
    fraud, flag = F.col(C.LABEL), F.col("lr_flagged")
    both = F.sum(F.when((fraud == 1) & (flag == 1), 1).otherwise(0))
    n_flag = F.sum(F.when(flag == 1, 1).otherwise(0))
    n_fraud = F.sum(F.when(fraud == 1, 1).otherwise(0))
    return mart.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(fraud.cast("double")).alias("fraud_rate"),
        F.avg(flag.cast("double")).alias("flag_rate"),
        ratio_or_null(both, n_flag).alias("precision"),
        ratio_or_null(both, n_fraud).alias("recall"),
    )


def summary(mart: DataFrame) -> DataFrame:
    """One row: rows, flagged count and rate, fraud count and rate."""
    return mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("lr_flagged"), F.lit(0)).cast("long").alias("flagged"),
        F.coalesce(F.sum(C.LABEL), F.lit(0)).cast("long").alias("fraud"),
    ).select(
        "rows", "flagged", ratio_or_null(F.col("flagged"), F.col("rows")).alias("flag_rate"),
        "fraud", ratio_or_null(F.col("fraud"), F.col("rows")).alias("fraud_rate"),
    )


def role_view(mart: DataFrame, region: str = "South", column: str = "customer_home_region") -> DataFrame:
    """The rows a static region role may see; apply before any aggregate."""
    return mart.filter(F.col(column) == F.lit(region))


def active_grants(grants: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Grants in force at ``as_of``: started, and not revoked by then."""
    t = ntz_literal(as_of)
    return grants.filter((F.col("granted_at") <= t) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t)))


def principal_view(mart: DataFrame, grants: DataFrame, principal: str, as_of: _dt.datetime) -> DataFrame:
    """Mart rows whose customer home region the principal holds an active grant for,
    each row once however often the region is granted.  The regions come from the
    grant table, so adaptive execution normally broadcasts them into the semi
    join after checking their size, and falls back to a shuffle join beyond it."""
    regions = (
        active_grants(grants, as_of)
        .filter(F.col("principal") == F.lit(principal))
        .select(F.col("home_region").alias("customer_home_region"))
        .distinct()
    )
    return mart.join(regions, "customer_home_region", "left_semi").select(*mart.columns)


def principal_counts(mart: DataFrame, grants: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per principal with an active grant: distinct granted regions and the rows,
    fraud rows and flagged rows those regions expose.  The mart is aggregated by
    region first, so no mart row is joined to grants."""
    per_region = mart.groupBy(F.col("customer_home_region").alias("home_region")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(C.LABEL).alias("fraud"),
        F.sum("lr_flagged").alias("flagged"),
    )
    pairs = active_grants(grants, as_of).select("principal", "home_region").distinct()
    return (
        pairs.join(per_region, "home_region", "left")
        .groupBy("principal")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("visible_rows"),
            F.coalesce(F.sum("fraud"), F.lit(0)).cast("long").alias("visible_fraud"),
            F.coalesce(F.sum("flagged"), F.lit(0)).cast("long").alias("visible_flagged"),
        )
    )


def customer_risk(mart: DataFrame) -> DataFrame:
    """Per customer: rows, fraud and flagged rows, share flagged, highest and mean
    score, and the time of the latest flagged row.  Combined map-side, so a house
    account holding a large share of rows costs one partial record per task."""
    flagged = F.col("lr_flagged") == 1
    return mart.groupBy(C.CUSTOMER_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(C.LABEL), F.lit(0)).cast("long").alias("fraud_rows"),
        F.coalesce(F.sum("lr_flagged"), F.lit(0)).cast("long").alias("flagged_rows"),
        F.avg(F.col("lr_flagged").cast("double")).alias("flag_rate"),
        F.max("lr_fraud_score").alias("max_score"),
        F.avg("lr_fraud_score").alias("mean_score"),
        F.max(F.when(flagged, F.col(C.TXN_DT))).alias("last_flagged_dt"),
    )


def review_queue(mart: DataFrame, k: int = 100) -> DataFrame:
    """The k flagged rows with the highest scores, ties by transaction ID: the list
    an analyst works through first.  Planned as a distributed top-k (each task
    keeps its own k best), never as a global sort."""
    return (
        mart.filter(F.col("lr_flagged") == 1)
        .orderBy(F.desc("lr_fraud_score"), F.asc(C.TXN_ID))
        .limit(int(k))
        .select(C.TXN_ID, C.CUSTOMER_ID, C.TXN_DT, C.TXN_AMT, "merchant_category", "customer_home_region",
                "lr_fraud_score", C.LABEL)
    )
