"""Secret scans over a ledger of content-addressed blobs.

A text is addressed by its SHA-256.  The ledger holds what each rule version found in
each blob.  A scan reads only the pairs of blob and rule version that the ledger lacks,
and joins the findings back to every path that holds the blob, so unchanged files and
copies cost one hash each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import body, for_join


@dataclass(frozen=True)
class Rule:
    """A pattern with a version.  ``hint`` must match every text that ``pattern`` matches;
    it spares the others.  Matches whose ``group`` is shorter than ``least`` are dropped
    after matching, so they still use up their characters."""

    kind: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i)(?:passw|secret|token|api_?key)", 2, 8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Rule("hex", 1, r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)


#: Findings are ordered by start, then by the rule's rank in the list, then by end.
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches as an array of spans in code points.  The pieces between the
    matches tell where each match starts."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("length"),
        F.transform(checked, F.length).alias("checked"),
    )

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                        (start + m["length"]).alias("end"), F.lit(rule.kind).alias("kind"))
        # The last piece has no match behind it: its lengths are NULL.
        spans = F.when(m["checked"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((start + m["length"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(none)


def blob_id(text: str | Column) -> Column:
    """The content address of a text, 32 bytes.  NULL counts as empty."""
    return F.unhex(F.sha2(body(text), 256))


def scan(
    versions: DataFrame,
    ledger: DataFrame | None = None,
    *,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """New ledger rows for the blobs of ``versions``: ``blob``, ``rules`` (the keys of the
    rule versions scanned now) and ``spans``.

    ``versions`` holds one row per path and version of its text.  Of equal texts one is
    scanned.  Append the result to the ledger; a later call with it scans only what is new.
    """
    rows = versions.select(F.col(id_col).alias("id"), body(text_col).alias("text"), blob_id(text_col).alias("blob"))
    copies = rows.groupBy("blob").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = rows.join(for_join(copies.select("blob", "first")), "blob", "left")
    rows = rows.filter(F.col("first").isNull() | (F.col("first") == F.col("id")))
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        todo = rows.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        missing = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        todo = rows.join(seen, "blob", "left").withColumn("rules", missing).filter(F.size("rules") > 0)
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(F.array_contains("rules", r.key), _spans(F.col("text"), r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    return todo.select("blob", "rules", F.sort_array(F.concat(*found)).alias("spans")).dropDuplicates(["blob"])


def findings(versions: DataFrame, ledger: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``versions`` with the ``spans`` that the ledger has for its text."""
    known = (
        ledger.filter(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("found"))
    )
    rows = versions.select(F.col(id_col), blob_id(text_col).alias("blob")).join(known, "blob", "left")
    return rows.select(F.col(id_col), F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
