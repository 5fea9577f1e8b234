"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and one
failure bit per rule.  A policy is a set of rules with a version; applying it, or finding
out what each rule alone removes, is bit arithmetic on the ledger and never reads the
texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import body, let, words

#: Rules by bit, lowest first.  Each is true where a document fails.
RULES: dict[str, Column | str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_symbols > 0.3 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 20 * n_words",
    "capitals": "n_capitals > 0.6 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, name in enumerate(RULES) if name in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_words"))
DEFAULT = Policy("default-1", tuple(RULES))


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice: the windows are hashed
    with their places and sorted, so that equal ones become neighbours."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        twins = F.filter(
            windows,
            lambda x, k: (F.get(windows, k - 1)["h"] == x["h"]) | (F.get(windows, k + 1)["h"] == x["h"]),
        )
        return let(F.sort_array(F.transform(twins, lambda x: x["at"])), covered)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")),
    )
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(let(F.sort_array(windows), repeated))


def ledger(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the measurements and ``failed``, the failure bits.

    A NULL or empty text has no words: all its measurements are 0 and it fails
    ``too_few_words`` alone.
    """
    text = body(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.col(id_col),
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeats"))).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
    ).select(
        F.col(id_col),
        F.col("w.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.col("l.n") - F.col("l.distinct")).cast("long").alias("n_dup_lines"),
        F.col("w.repeats").cast("long").alias("n_repeat_words"),
        F.col("l.n").cast("long").alias("n_lines"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """True for ledger rows that break no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policies: Sequence[Policy] = (BASE, DEFAULT)) -> DataFrame:
    """Per policy and rule: documents that fail the rule (``failing``), and those that only
    this rule removes (``only_this``), counted from the ledger's bits in one pass."""
    grouped = rows.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    cases = [
        F.struct(F.lit(p.version).alias("policy"), F.lit(rule).alias("rule"),
                 F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"),
                 F.lit(p.mask).cast("long").alias("mask"))
        for p in policies for rule in p.rules
    ]
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        grouped.select("failed", "n", F.inline(F.array(*cases)))
        .groupBy("policy", "rule")
        .agg(
            F.coalesce(F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(hit == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: Policy = DEFAULT, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns and no others.

    The rules are evaluated beside the row, so no join on the id is needed."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    carried = docs.select(row, F.col(text_col).alias("text"))
    marked = ledger(carried, id_col="row", text_col="text").filter(passes(policy))
    return marked.select("row.*")
