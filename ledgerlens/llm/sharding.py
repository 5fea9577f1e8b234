"""Shards of nearly equal size in which equal documents stay together.

Groups of equal texts cannot be divided.  They are taken by falling size, and each goes into
the shard with the least room that still holds it; the smallest capacity for which the wanted
number of shards suffices makes the shards nearly equal.

Only the largest groups are placed one by one.  The others are small against a shard and are
gathered by a hash into a fixed number of lots, which are then placed like groups.  So the
driver handles the same few thousand sizes for any number of documents.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import body
from ledgerlens.session import cut_lineage

#: Lots of small groups for each shard.  A group of more than a lot's share is placed alone.
LOTS = 512


class _Room:
    """A balanced search tree (a treap) of shards by the room that is left in them."""

    def __init__(self):
        self.root, self.draw = None, random.Random(7)

    def _split(self, node, key):
        """The nodes before ``key`` and those from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], rest = self._split(node[2], key)
            return node, rest
        first, node[1] = self._split(node[1], key)
        return first, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[3] < b[3]:
            a[2] = self._join(a[2], b)
            return a
        b[1] = self._join(a, b[1])
        return b

    def add(self, room: int, shard: int) -> None:
        first, rest = self._split(self.root, (room, shard))
        self.root = self._join(self._join(first, [(room, shard), None, None, self.draw.random()]), rest)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room for ``size``, None if there is none."""
        first, rest = self._split(self.root, (size, -1))
        node = rest
        while node and node[1]:
            node = node[1]
        if node:
            _, rest = self._split(rest, (node[0][0], node[0][1] + 1))
        self.root = self._join(first, rest)
        return node and node[0]


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The shard of every size when the largest go first, each into the tightest shard that
    holds it.  A size beyond the capacity gets a shard of its own."""
    rooms, shards, opened = _Room(), [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room, shard = rooms.take(sizes[k]) or (capacity, opened)
        opened += shard == opened
        shards[k] = shard
        rooms.add(room - sizes[k], shard)
    return shards


def even_fit(sizes: list[int], shards: int) -> list[int]:
    """``best_fit`` with about the smallest capacity that needs no more than ``shards`` shards."""
    least = max([-(-sum(sizes) // shards), *sizes], default=0)
    low, slack = 0, 0
    while max(found := best_fit(sizes, least + slack), default=0) >= shards:
        low, slack = slack + 1, 2 * slack + 1
    while low < slack and slack - low > slack >> 5:
        middle = (low + slack) // 2
        tried = best_fit(sizes, least + middle)
        if max(tried) < shards:
            found, slack = tried, middle
        else:
            low = middle + 1
    return found


def shard(docs: DataFrame, shards: int = 16, *, block_rows: int = 200_000, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Every document's place: ``doc_id``, ``size`` (bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot``, numbered from 0 within the shard.

    A NULL text is an empty one.  Repeated rows are documents of their own in the same
    shard.  A group of equal texts larger than a shard's share makes its shard that much
    larger.  An empty table gives an empty one."""
    text = body(text_col)
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest"),
    ))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    lots = LOTS * shards
    large = F.col("size") > (total[0] or 0) // lots
    # At most one group in a lot's share of all bytes is large.
    alone = cut_lineage(groups.filter(large).select("digest", "size"))
    lot = F.pmod(F.xxhash64("digest"), F.lit(lots))
    small = rows.join(F.broadcast(alone.select("digest")), "digest", "left_anti")
    gathered = small.groupBy(lot.alias("lot")).agg(F.sum("size").alias("size"))
    units = [(None, r["lot"], r["size"]) for r in gathered.collect()] + [(r["digest"], None, r["size"]) for r in alone.collect()]
    units.sort(key=lambda u: (u[2], u[1] if u[0] is None else -1, bytes(u[0] or b"")))
    places = even_fit([u[2] for u in units], shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame([(*u[:2], p) for u, p in zip(units, places)], "large binary, lot long, shard int")
    by_group = F.broadcast(placed.filter("large IS NOT NULL").select(F.col("large").alias("digest"), F.col("shard").alias("own")))
    by_lot = F.broadcast(placed.filter("large IS NULL").select("lot", "shard"))
    dealt = rows.withColumn("lot", lot).join(by_group, "digest", "left").join(by_lot, "lot", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard")
    )
    return numbered_slots(dealt, max(1, (total[1] or 0) // (block_rows * shards)))


def numbered_slots(dealt: DataFrame, blocks: int) -> DataFrame:
    """``slot`` from 0 within each shard: rows are numbered in blocks, by a hash, and the
    blocks' counts are added up."""
    block = F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)).cast("int")
    dealt = dealt.withColumn("_block", block)
    counts = dealt.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id", "text_crc32", "size"))
    return dealt.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot")
    )
