"""Near duplicates by DartMinHash.

A document is a weighted set of word shingles.  Every unit of weight is a strip at which
darts are thrown: their times of arrival come from hashes, so equal strips are hit by the
same darts in every document.  Each dart belongs to one of the signature's coordinates,
and the earliest dart per coordinate is kept.  Two documents keep the same dart with a
probability equal to their weighted Jaccard similarity.  The number of darts depends on the
signature's length and not on the document's.

All documents that share a band of coordinates are compared.  Where few share one, their
pairs become rows.  Bands shared by many tie documents to crowds, and a crowd is compared
block by block, with one row per pair of blocks: a hub and its thousands of copies need
every comparison, but not a row for each.  Signatures settle the clear cases; where they
leave doubt, the shingles decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import rolling
from ledgerlens.llm.text import body, for_join, numbered
from ledgerlens.session import cut_lineage

_U = np.uint64
COORDINATES, ROWS = 128, 4
#: Bands shared by more documents than this tie them to a crowd.
CROWD = 8
#: Documents and bytes of text in a block of a crowd, on average.
BLOCK_DOCS, BLOCK_BYTES = 1024, 4 << 20


def shingles(
    data: np.ndarray, bounds: np.ndarray, width: int, weighted: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of the distinct shingles of every text.  A text of
    fewer words is one shingle; one without words has none."""
    starts, ends, text = rolling.word_spans(data, bounds)
    words = rolling.mix(rolling.Substrings(data).hash(starts, ends))
    n = np.bincount(text, minlength=len(bounds) - 1)
    first = np.cumsum(n) - n
    place = np.arange(len(words)) - first[text]
    at = np.flatnonzero((place <= n[text] - width) | (place == 0))
    padded = np.concatenate([words, np.zeros(width, _U)])
    owner = np.concatenate([text, np.full(width, -1)])
    value = np.zeros(len(at), _U)
    for k in range(width):
        value = rolling.mix(value + np.where(owner[at + k] == text[at], padded[at + k], _U(k + 1)))
    order = np.lexsort((value, text[at]))
    text, value = text[at][order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    begin = np.flatnonzero(new)
    weight = np.diff(np.append(begin, len(value))) if weighted else np.ones(len(begin), np.int64)
    return text[begin], value[begin], weight


def strips(text: np.ndarray, value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every unit of weight; equal ones make up what texts share."""
    strip_text = np.repeat(text, weight)
    copy = np.arange(len(strip_text)) - np.repeat(np.cumsum(weight) - weight, weight)
    return strip_text, rolling.mix(np.repeat(value, weight) + copy.astype(_U) * _U(0x9E3779B97F4A7C15))


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The kept dart of every coordinate for each of ``n`` texts (uint32); texts without
    shingles have 0 everywhere."""
    k = COORDINATES
    strip_text, strip = strips(text, value, weight)
    total = np.bincount(strip_text, minlength=n)
    best = np.full(n * k, np.iinfo(np.uint64).max, np.uint64)
    todo = total > 0
    horizon = (k * np.log(k) + 2 * k) / np.maximum(total, 1)  # darts expected until all coordinates are hit
    while todo.any():
        live = np.flatnonzero(todo[strip_text])
        time, seed, owner = np.zeros(len(live)), strip[live], strip_text[live]
        while len(seed):
            seed = rolling.mix(seed + _U(1))
            time = time - np.log(((seed >> _U(11)).astype(np.float64) + 0.5) / 2.0**53)
            near = time < horizon[owner]
            time, seed, owner = time[near], seed[near], owner[near]
            dart = rolling.mix(seed ^ _U(0x5851F42D4C957F2D))
            # Positive floats sort like their bits: the earliest time wins, then the dart.
            packed = (time.astype(np.float32).view(np.uint32).astype(_U) << _U(32)) | (dart >> _U(32))
            np.minimum.at(best, owner * k + (dart % _U(k)).astype(np.int64), packed)
        todo &= (best.reshape(n, k) == np.iinfo(np.uint64).max).any(axis=1)
        horizon = np.where(todo, horizon * 2, horizon)
    best[best == np.iinfo(np.uint64).max] = 0
    return best.reshape(n, k).astype(np.uint32)


def _signed(docs: DataFrame, width: int, weighted: bool) -> DataFrame:
    """id, ``same`` (a hash of the shingle set), the bands' keys and the signature's low bytes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.slices(batch.column(1)):
                n = len(bounds) - 1
                text, value, weight = shingles(data, bounds, width, weighted)
                kept = signatures(text, value, weight, n)
                same = np.zeros(n, _U)
                np.add.at(same, text, rolling.mix(value * weight.astype(_U)))
                bands = kept.reshape(n, -1, ROWS).astype(_U)
                keys = np.zeros(bands.shape[:2], _U) + np.arange(bands.shape[1]).astype(_U)
                for r in range(ROWS):
                    keys = rolling.mix(keys + bands[:, :, r])
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(same.view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), keys.shape[1]).cast(
                            pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in kept.astype("<u2")], pa.binary()),
                    ],
                    ["id", "same", "bands", "signature"],
                )

    rows = docs.select(F.col("id"), F.col("text"))
    return rows.mapInArrow(sign, "id long, same long, bands array<long>, signature binary")


def _pairs(bands: DataFrame) -> DataFrame:
    """All pairs of documents with a common band key, none of which more than ``CROWD`` share."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old_keys, old_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([old_keys, np.asarray(batch.column(0))])
            ids = np.concatenate([old_ids, np.asarray(batch.column(1))])
            left, right = [], []
            for step in range(1, CROWD):
                hit = np.flatnonzero(keys[step:] == keys[:-step])
                hit = hit[hit + step >= len(old_keys)]
                left.append(ids[hit])
                right.append(ids[hit + step])
            a, b = np.concatenate(left), np.concatenate(right)
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            old_keys, old_ids = keys[1 - CROWD :], ids[1 - CROWD :]

    ordered = bands.select("key", "id").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(pairs, "a long, b long").filter("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, for all ids in ``links`` (a, b).

    Every round hangs each id's larger neighbours, then its smaller ones, under the
    smallest one it sees, until nothing moves."""
    links = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v"))
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v")
        links = cut_lineage(down.union(low.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("root")).union(roots)


def _agreement(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs with the share of coordinates on which their signatures agree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, COORDINATES) for k in (2, 3)
            )
            share = pa.array((x == y).mean(axis=1))
            yield pa.record_batch([batch.column(0), batch.column(1), share], ["a", "b", "share"])

    sides = signed.select("id", "signature")
    joined = pairs.join(sides.toDF("a", "x"), "a").join(sides.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return joined.mapInArrow(compare, "a long, b long, share double")


def _similar(pairs: DataFrame, docs: DataFrame, threshold: float, width: int, weighted: bool) -> DataFrame:
    """The pairs whose texts have at least the threshold's similarity, shingle by shingle."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = pa.concat_arrays([batch.column(2).slice(i, 1), batch.column(3).slice(i, 1)])
                (_, data, bounds), = rolling.slices(both, 1 << 62)
                text, value, weight = shingles(data, bounds, width, weighted)
                _, at_x, at_y = np.intersect1d(value[text == 0], value[text == 1], return_indices=True)
                shared = np.minimum(weight[text == 0][at_x], weight[text == 1][at_y]).sum()
                keep[i] = shared >= threshold * (weight.sum() - shared) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = cut_lineage(docs.join(involved, "id", "left_semi"))
    joined = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return joined.mapInArrow(compare, "a long, b long")


def _shared(texts: pa.Array, n: int, width: int, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each of the first ``n`` texts shares with each of the others, and the
    weight of every text."""
    found = []
    for first, data, bounds in rolling.slices(texts):
        text, strip = strips(*shingles(data, bounds, width, weighted))
        found.append((first + text, strip))
    text, strip = (np.concatenate(c) for c in zip(*found))
    _, column = np.unique(strip, return_inverse=True)
    left = text < n
    both = (np.bincount(column[left], minlength=len(strip)) > 0) & (np.bincount(column[~left], minlength=len(strip)) > 0)
    kept = np.flatnonzero(both[column])
    kept = kept[np.argsort(column[kept], kind="stable")]
    row, column = text[kept], (np.cumsum(both) - 1)[column[kept]]
    shared = np.zeros((n, len(texts) - n), np.float32)
    slab = 4096
    for first in range(0, int(both.sum()), slab):
        part = slice(*np.searchsorted(column, [first, first + slab]))
        has = np.zeros((len(texts), slab), np.float32)
        has[row[part], column[part] - first] = 1
        shared += has[:n] @ has[n:].T
    return shared, np.bincount(text, minlength=len(texts))


def _resemble(
    x: pa.RecordBatch, y: pa.RecordBatch, threshold: float, doubt: float, width: int, weighted: bool
) -> np.ndarray:
    """Which documents (signature, text) of one block resemble which of the other."""
    sides = (np.frombuffer(b"".join(s["signature"].to_pylist()), "<u2").reshape(-1, COORDINATES) for s in (x, y))
    agree = np.zeros((x.num_rows, y.num_rows), np.uint8)
    for p, q in zip(*(np.ascontiguousarray(s.T) for s in sides)):
        agree += p[:, None] == q
    similar = agree >= COORDINATES * (threshold + doubt)
    unclear = (agree >= COORDINATES * (threshold - doubt)) & ~similar
    rows, columns = np.flatnonzero(unclear.any(axis=1)), np.flatnonzero(unclear.any(axis=0))
    if len(rows):
        texts = pa.concat_arrays([x["text"].take(pa.array(rows)), y["text"].take(pa.array(columns))])
        shared, weight = _shared(texts, len(rows), width, weighted)
        union = weight[: len(rows), None] + weight[len(rows) :] - shared
        at = np.ix_(rows, columns)
        similar[at] |= unclear[at] & (shared >= threshold * union - 1e-9)
    return similar


def _lowest(similar: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids of both sides, the smallest id they are connected to."""
    none = np.iinfo(np.int64).max
    while True:
        low_x = np.minimum(x, np.where(similar, y, none).min(axis=1))
        low_y = np.minimum(y, np.where(similar, low_x[:, None], none).min(axis=0))
        if (low_x == x).all() and (low_y == y).all():
            return x, y
        x, y = low_x, low_y


def _in_crowds(
    crowds: DataFrame, signed: DataFrame, docs: DataFrame, threshold: float, doubt: float, width: int, weighted: bool
) -> DataFrame:
    """Documents that resemble others of their crowd: a connected id and the number of
    ``links``, for each pair of blocks they were compared in."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                x, y = (pa.RecordBatch.from_struct_array(batch[side][k].values) for side in ("x", "y"))
                similar = _resemble(x, y, threshold, doubt, width, weighted)
                alone = batch["i"][k] == batch["j"][k]
                if alone:  # both sides are the same block, in the same order
                    np.fill_diagonal(similar, False)
                ids = [np.asarray(x["id"]), np.asarray(y["id"])]
                for axis, (id_, low) in enumerate(zip(ids, _lowest(similar, *ids))):
                    links = similar.sum(axis=1 - axis)
                    at = links > 0
                    if not (alone and axis):
                        yield pa.record_batch([pa.array(c[at]) for c in (id_, low, links)], ["id", "low", "links"])

    texts = docs.join(for_join(crowds), "id").dropDuplicates(["id"])
    members = cut_lineage(texts.join(signed.select("id", "signature"), "id"))
    size = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    parts = members.groupBy("crowd").agg(F.ceil(size).alias("parts"))
    blocks = cut_lineage(
        members.join(for_join(parts), "crowd")
        .groupBy("crowd", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "signature", "text")).alias("members"))
    )
    left = blocks.select("crowd", F.col("part").alias("i"), F.expr("explode(sequence(part, parts - 1)) AS j"),
                         F.col("members").alias("x"))
    right = blocks.select("crowd", F.expr("explode(sequence(0L, part)) AS i"), F.col("part").alias("j"),
                          F.col("members").alias("y"))
    return left.join(right, ["crowd", "i", "j"]).mapInArrow(compare, "id long, low long, links long")


def near_copies(
    docs: DataFrame, *, threshold: float = 0.8, width: int = 5, weighted: bool = False, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with the group of near copies it belongs to: id, ``group_id`` (the
    smallest id of the group), ``group_size``, and ``links``, the number of documents it was
    directly found to resemble besides those with the same shingles.

    Similarity is that of the sets of ``width``-word shingles or, if ``weighted``, of the
    sets weighted by how often each occurs.  Texts without any word resemble nothing, not
    even each other.  Rows that repeat an id are one document; a NULL id stays alone.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), body(text_col).alias("text"))
    named = rows.filter("id IS NOT NULL")
    signed = cut_lineage(_signed(named, width, weighted))
    # Documents with the same shingles are one node from here on.
    nodes = signed.filter("same != 0").groupBy("same").agg(F.min("id").alias("node"))
    distinct = cut_lineage(
        signed.join(nodes, (signed["same"] == nodes["same"]) & (F.col("id") == F.col("node")), "left_semi")
        .dropDuplicates(["id"])
    )
    doubt = 4 * (threshold * (1 - threshold) / COORDINATES) ** 0.5
    bands = distinct.select("id", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    large = for_join(shared.filter(F.col("n") > CROWD).select("key", "first"))
    crowds = components(bands.join(large, "key").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    crowds = cut_lineage(crowds.withColumnRenamed("root", "crowd"))
    crowded = cut_lineage(_in_crowds(crowds, distinct, named, threshold, doubt, width, weighted))
    # Pairs within a crowd are settled; the others are those that share a band with few.
    crowd = lambda side: for_join(crowds.select(F.col("id").alias(side), F.col("crowd").alias(f"crowd_{side}")))
    pairs = _pairs(bands.join(large, "key", "left_anti")).join(crowd("a"), "a", "left").join(crowd("b"), "b", "left")
    pairs = pairs.filter("crowd_a IS NULL OR crowd_b IS NULL OR crowd_a != crowd_b").select("a", "b")
    scored = cut_lineage(_agreement(pairs, distinct))
    clear = scored.filter(F.col("share") >= threshold + doubt).select("a", "b")
    unclear = scored.filter((F.col("share") < threshold + doubt) & (F.col("share") >= threshold - doubt))
    settled = _similar(unclear.select("a", "b"), named, threshold, width, weighted).distinct()
    links = cut_lineage(clear.union(settled))
    groups = components(links.union(crowded.select("id", "low")))
    degree = links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("long").alias("links"))
    degree = degree.union(crowded.select("id", "links")).groupBy("id").agg(F.sum("links").alias("links"))
    placed = (
        nodes.join(groups.withColumnRenamed("id", "node"), "node", "left")
        .join(degree.withColumnRenamed("id", "node"), "node", "left")
        .select("same", F.coalesce("root", "node").alias("root"), "links")
    )
    members = signed.select("id", "same").distinct().join(placed, "same", "left")
    members = cut_lineage(members.select("id", F.coalesce("root", "id").alias("group_id"), "links"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    found = members.join(sizes, "group_id", "left").select(
        F.col("id").alias(id_col),
        "group_id",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )
    nameless = rows.filter("id IS NULL").select(
        F.col("id").alias(id_col), F.col("id").alias("group_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(0).cast("long").alias("links"),
    )
    return found.union(nameless)


def keep_one(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents less all but one of every group of near copies, columns as given.

    Every row counts as a document, also where ids repeat or are NULL.  The row with the
    smallest id stays."""
    rows = numbered(docs)
    marks = near_copies(rows, id_col="_row", **options).filter("group_size > 1").select("_row", "group_id")
    marks = cut_lineage(rows.select("_row", F.col(id_col).alias("id")).join(for_join(marks), "_row"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"]
    kept = marks.groupBy("group_id").agg(first.alias("_row"))
    gone = marks.join(for_join(kept.select("_row")), "_row", "left_anti").select("_row")
    return rows.join(for_join(gone), "_row", "left_anti").select(*[rows[c] for c in docs.columns])
