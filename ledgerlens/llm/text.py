"""Column builders and size checks shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage, new_run_dir

#: A blank is a space or one of the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def body(text: str | Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The blank-separated words of a text as an array."""
    return F.array_remove(F.split(text, BLANK_RUN), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, also where ``use`` refers to
    it inside another array function."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def for_join(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df``, stored, and marked for broadcast only if it has at most ``max_rows`` rows.

    For tables of short fixed-width rows, so that the row count bounds the bytes.
    Beyond the bound Spark joins by a shuffle as usual."""
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row, ``_row``, stored so that it stays."""
    path = new_run_dir(df.sparkSession, "numbered")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def only(df: DataFrame, ids: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``df`` whose ``id`` is in ``ids`` (id long), before they are shuffled if
    the list is short enough to broadcast; all rows otherwise, for an inner join to sort out."""
    stored = cut_lineage(ids.distinct())
    if stored.limit(max_rows + 1).count() > max_rows:
        return df
    return df.join(F.broadcast(stored), "id", "left_semi")
