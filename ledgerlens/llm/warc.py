"""WARC archives: writing with revisit records, and reading by boundary-chain verification.

A payload may itself contain the line that opens a record.  The reader therefore treats
every such line as a candidate only.  Each candidate states where its successor starts;
starting from the top of the file, pointer jumping marks the candidates that the chain
reaches, and what lies between two of them belongs to the first.

Spark's text source does the splitting: its line separator is the opening line on reading,
and the blank lines behind each record on writing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import body, for_join, numbered
from ledgerlens.session import cut_lineage

OPENING = "WARC/1.0\r\n"
MARK = "WARC/1."  # opens a record of either version
END = "\r\n\r\n"


class DamagedArchive(ValueError):
    """Bytes of an archive belong to no record."""


def write_archive(
    pages: DataFrame, path: str, *, least: int = 1000, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
    url_col: str = "url", payload_col: str = "html",
) -> None:
    """Write one record per page, gzip-compressed, one archive per task; ``path`` must not exist.

    Of equal payloads of at least ``least`` bytes the page with the largest id is stored as
    a response; the others become revisit records without a payload that refer to it.  A
    NULL payload counts as empty.  Rows that repeat that largest id are all responses.
    """
    payload = body(payload_col)
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        F.regexp_replace(body(url_col), r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha1(payload).alias("sha1"),
    )
    stored = (
        rows.filter(F.col("bytes") >= least)
        .groupBy(F.unhex("sha1").alias("digest"))
        .agg(F.max("order").alias("stored"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "stored")
    )
    rows = rows.join(for_join(stored), (F.unhex("sha1") == F.col("digest")) & (F.col("bytes") >= least), "left")
    revisit = F.col("stored").isNotNull() & ~F.col("order").eqNullSafe(F.col("stored"))
    content = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "X-Payload-Length": F.col("bytes").cast("string"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("stored").cast("string"), F.lit(">"))),
        "Content-Length": F.octet_length(content).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields.items()]
    record = F.concat(F.lit(OPENING), *[F.coalesce(x, F.lit("")) for x in lines], F.lit("\r\n"), content)
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def field(header: Column, name: str) -> Column:
    """A header field's value, NULL if the record has none."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def _reached(candidates: pd.DataFrame) -> pd.DataFrame:
    """Mark the candidates of one file that the chain from its first byte reaches, and
    give every candidate the start of the record it lies in."""
    c = candidates.sort_values("at", ignore_index=True)
    at, after = c["at"].to_numpy(), c["after"].fillna(-1).to_numpy(np.int64)
    jump = np.minimum(np.searchsorted(at, after), len(at) - 1)
    jump = np.where(at[jump] == after, jump, np.arange(len(at)))  # a chain that breaks ends where it is
    reached = at == 0
    for _ in range(len(at).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    last = np.flatnonzero(reached)[-1:]
    upto = after[last[0]] if len(last) else 0
    if upto != c["end"].iloc[-1]:
        raise DamagedArchive(f"{c['file'].iloc[0]}: no record holds the bytes behind byte {at[last[0]] if len(last) else 0}")
    record = np.maximum.accumulate(np.where(reached, at, -1))
    pieces = np.unique(record, return_inverse=True, return_counts=True)
    return c[["_row"]].assign(file=c["file"], record=record, pieces=pieces[2][pieces[1]])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives (version 1.0 or 1.1) under ``path``: ``header`` and
    ``payload`` (binary).

    Large uncompressed archives are split between tasks.  The pieces are stored with a number
    of their own, because the next read may split the files elsewhere.  Only the list of
    candidates, a few numbers each, is gathered per file.  Raises ``DamagedArchive`` where the
    chain of records breaks before the end of a file."""
    pieces = numbered(spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    ))
    header = F.substring_index("value", END, 1)
    needs = F.octet_length(header) + 2 * len(END) + field(header, "Content-Length").try_cast("long")
    index = pieces.select(
        "file", "block", "_row", (F.octet_length("value") + len(MARK)).cast("long").alias("length"),
        F.when(F.col("value").rlike("^[01]\r\n"), needs).alias("needs"),
    )
    # A piece starts behind the mark of its record, so its record starts where the piece
    # before it ends, less that mark.
    earlier = Window.partitionBy("file").orderBy("block", "_row").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum("length").over(earlier), F.lit(0)) - len(MARK)
    placed = index.withColumn("at", at).withColumn("end", F.col("at") + F.col("length")).filter("at >= 0 OR end > 0")
    placed = placed.select("file", "_row", "at", (F.col("at") + len(MARK) + F.col("needs")).alias("after"), "end")
    marks = cut_lineage(
        placed.groupBy("file").applyInPandas(_reached, "_row long, file string, record long, pieces long")
    )
    # Few payloads hold an opening line; only their pieces have to be brought together.  All
    # others are whole records and stay where they are.  An empty piece outside of a payload
    # is what lies before the first record of a file.
    cut = for_join(marks.filter("pieces > 1").select("_row", "file", "record"))
    joined = (
        pieces.drop("file").join(cut, "_row")
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("block", "_row", F.col("value").cast("binary").alias("value")))).alias("p"))
        .select(F.array_join(F.transform("p", lambda x: x["value"].cast("string")), MARK).alias("value"))
    )
    parts = pieces.filter("value != ''").join(cut.select("_row"), "_row", "left_anti").select("value").union(joined)
    size = field(header, "Content-Length").cast("int")
    raw = F.col("value").cast("binary")
    return parts.select(
        F.substring(header, len("0\r\n") + 1, 1 << 30).alias("header"),
        F.substring(raw, F.octet_length(header) + len(END) + 1, size).alias("payload"),
    )


def page_id(urn: Column) -> Column:
    """The page id in a record id, NULL if it has none."""
    return F.regexp_extract(urn, r"<urn:page:(-?\d*)>", 1).try_cast("long")
