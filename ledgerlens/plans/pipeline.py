"""The batch pipeline as one object.

Each layer is stored with a key of what it is made of: the input files, the library's version
and whatever else shaped it.  A run reads the stored layer with its key and computes one only
where there is none, so reports over the same input share their layers.  Only runs that
publish write to the lake; others keep what they had to compute in the checkpoint folder."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import __version__
from ledgerlens import config as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import quality
from ledgerlens.operators.mart import mart_rows
from ledgerlens.operators.scoring import Term, read_terms, score_rows
from ledgerlens.operators.wide_logistic import score_with_table
from ledgerlens.session import checkpoint_root, default_lake
from ledgerlens.sources.tables import (
    current_version,
    fingerprint,
    new_version,
    read_validated,
    version_made_of,
    write_layer,
)

TRANSACTIONS = "card_transactions"
CUSTOMERS = "bank_customers"
GRANTS = "region_grants"
TERMS = "scoring_terms"

log = logging.getLogger(__name__)


class GateMismatch(RuntimeError):
    """The quality gate's outputs do not add up to its input."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class PipelineRun:
    """Lazily computed layers of one pipeline run over the tables in ``data_dir``.

    With ``publish`` its layers become the current ones of the lake.  With ``afresh`` every
    layer is computed, whatever is stored.  ``inputs`` names the input where the transactions
    are a copy of it; by default it is the fingerprint of the transaction files."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake: str | None = None,
        *,
        transactions_path: str | None = None,
        customers_path: str | None = None,
        model: str | None = None,
        publish: bool = False,
        afresh: bool = False,
        inputs: str | None = None,
        **feature_opts,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = lake or default_lake(spark)
        self.transactions_path = transactions_path or table_path(data_dir, TRANSACTIONS)
        self.customers_path = customers_path or table_path(data_dir, CUSTOMERS)
        self.model = model
        self.publish = publish
        self.afresh = afresh
        self.inputs = inputs or fingerprint(spark, self.transactions_path)
        self.feature_opts = feature_opts

    # stored layers --------------------------------------------------------
    @property
    def _kept(self) -> str:
        return f"{checkpoint_root(self.spark).rstrip('/')}/ledgerlens/layers"

    def stored(self, name: str, compute: Callable[[], DataFrame], *made_of: object) -> DataFrame:
        """The layer ``name`` of this run's input, computed only if it is not stored yet."""
        key = hashlib.sha256(repr((self.inputs, __version__, *made_of)).encode()).hexdigest()[:20]
        find = lambda lake, **how: None if self.afresh else version_made_of(self.spark, lake, name, key, **how)
        path = find(self.lake, current=self.publish)
        if path is None:
            known = find(self._kept) or (find(self.lake) if self.publish else None)
            if known and not self.publish:
                path = known
            else:
                rows = self.spark.read.parquet(known) if known else compute()
                path = write_layer(rows, self.lake if self.publish else self._kept, name, key)
        return self.spark.read.parquet(path)

    # inputs -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @cached_property
    def staged(self) -> DataFrame:
        """Transactions exactly as delivered, after a schema check."""
        return read_validated(self.spark, self.transactions_path, C.TRANSACTION_SCHEMA)

    @cached_property
    def customers(self) -> DataFrame:
        return read_validated(self.spark, self.customers_path, C.CUSTOMER_SCHEMA)

    @cached_property
    def model_path(self) -> str:
        """The term table to score with: the lake's layer ``model`` if one is named, else the saved one."""
        return current_version(self.spark, self.lake, self.model) if self.model else table_path(self.data_dir, TERMS)

    @cached_property
    def terms(self) -> list[Term]:
        return read_terms(self.spark.read.parquet(self.model_path))

    # quality gate ---------------------------------------------------------
    @cached_property
    def gate(self) -> dict[str, DataFrame]:
        """The clean table and the quarantine, checked to add up to what was staged."""
        sides = {"clean": quality.clean_rows, "quarantine": quality.quarantine_rows}
        tables = {
            side: self.stored(f"dq_{side}_transactions", lambda rows=rows: rows(self._tagged)) for side, rows in sides.items()
        }
        # Counts of whole files come from their footers.
        self.gate_counts = {side: table.count() for side, table in tables.items()}
        total = self.staged.count()
        if sum(self.gate_counts.values()) != total:
            raise GateMismatch(f"{self.gate_counts} do not add up to {total} staged rows")
        return tables

    @cached_property
    def _tagged(self) -> DataFrame:
        return quality.tag_failures(self.staged)

    @property
    def clean(self) -> DataFrame:
        return self.gate["clean"]

    @property
    def quarantine(self) -> DataFrame:
        return self.gate["quarantine"]

    def report_reasons(self) -> dict[str, int]:
        """Quarantined rows per failed rule; also written to the log."""
        counts = {r["reason"]: int(r["n"]) for r in quality.reason_counts(self.quarantine).collect()}
        log.info("gate: %s clean, %s quarantined, by reason %s",
                 self.gate_counts["clean"], self.gate_counts["quarantine"], counts)
        return counts

    # features, scores, mart ---------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        opts = self.feature_opts
        return self.stored("features_transactions", lambda: feat.build_features(self.clean, **opts), sorted(opts.items()))

    @cached_property
    def scored(self) -> DataFrame:
        """Feature rows with the model's score and flag at the mart threshold.  The saved
        table has a few dozen terms; a fitted one may have any number of levels."""
        if self.model:
            return score_with_table(self.features, self.spark.read.parquet(self.model_path))
        return score_rows(self.features, self.terms, C.MART_THRESHOLD)

    @cached_property
    def mart(self) -> DataFrame:
        """Every clean row with its features, score and flag."""
        model = fingerprint(self.spark, self.model_path)
        return self.stored("fraud_mart", lambda: mart_rows(self.scored), sorted(self.feature_opts.items()), model)

    def layer(self, name: str) -> str:
        """A path for a new version of a layer that is not written by ``stored``."""
        return new_version(self.lake if self.publish else self._kept, name)
