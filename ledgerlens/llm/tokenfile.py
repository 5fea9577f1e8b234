"""Files of token ids.

A file is a row of frames.  A frame holds some megabytes of documents: a fixed
header, the documents' ids and token counts, the frame's token ids by falling frequency,
and the tokens, as ranks in that list, in blocks of the adaptive range coder, each with its
length and the CRC-32 of its ranks.  Any block can be decoded with its frame's list alone.

Spark's text writer stores the frames, with a line feed behind each, so files reach every
store that Spark can write to and a lost task is simply written again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import idcoder
from ledgerlens.llm.text import body
from ledgerlens.llm.tokens import TokenEncoder, portions
from ledgerlens.session import cut_lineage

MAGIC = b"TOKENS1\n"
_HEADER = struct.Struct("<8sIQII")  # magic, documents, tokens, blocks, distinct tokens
_NO_ID = -(1 << 63)
_FRAME_BYTES = 16 << 20  # of text, about a thousand blocks of ids
_FRAMES = 100  # in a file, so that it fits into one value when it is read


def pack_frame(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One frame; ``ids`` are those of all documents in a row."""
    uses = np.bincount(ids, minlength=1)
    by_use = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)].astype("<u2")
    rank = np.zeros(len(uses), np.uint16)
    rank[by_use] = np.arange(len(by_use))
    ids = rank[ids]
    blocks = idcoder.encode(ids)
    sums = [zlib.crc32(ids[i : i + idcoder.BLOCK].tobytes()) for i in range(0, len(ids), idcoder.BLOCK)]
    index = np.array([[len(b), s] for b, s in zip(blocks, sums)], "<u4")
    head = _HEADER.pack(MAGIC, len(doc_ids), len(ids), len(blocks), len(by_use))
    parts = [doc_ids.astype("<i8"), counts.astype("<i8"), by_use, index]
    return b"".join([head, *(p.tobytes() for p in parts), *blocks])


def unpack_frames(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The frames of a file as (document ids, token counts, tokens).  Raises ValueError
    where the bytes are not what was written."""
    at = 0
    while at < len(data):
        magic, docs, total, n, distinct = _HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no frame at byte {at}")
        at += _HEADER.size
        doc_ids, counts = np.frombuffer(data, "<i8", 2 * docs, at).reshape(2, docs)
        at += 16 * docs
        by_use = np.frombuffer(data, "<u2", distinct, at)
        at += 2 * distinct
        index = np.frombuffer(data, "<u4", 2 * n, at).reshape(n, 2)
        at += 8 * n
        blocks = []
        for length in index[:, 0].tolist():
            blocks.append(data[at : at + length])
            at += length
        ids = idcoder.decode(blocks, total)
        for k, wanted in enumerate(index[:, 1].tolist()):
            if zlib.crc32(ids[k * idcoder.BLOCK : (k + 1) * idcoder.BLOCK].tobytes()) != wanted:
                raise ValueError(f"block {k} of the frame before byte {at} is damaged")
        at += 1  # the line feed
        yield doc_ids, counts, by_use[ids]


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, *, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the files in ascending id order.

    A NULL text is an empty one and a NULL id comes first.  Repeated ids stay apart, in any
    order.  ``path`` must not exist."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.shared(vocabulary)
        for batch in batches:
            for part in portions(batch, 1, _FRAME_BYTES):
                ids, counts = encoder.encode(part.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint16)
                frame = pack_frame(np.asarray(part.column(0).fill_null(_NO_ID)), counts + 1, ids)
                yield pa.record_batch([pa.array([frame], pa.binary())], ["frame"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), body(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    coded = ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    coded.write.option("maxRecordsPerFile", _FRAMES).text(path)


def file_place(path: Column) -> Column:
    """Where a file stands among those that Spark wrote together: the number of its task, then
    of the file.  As text, part-100000 would come before part-99999."""
    number = lambda pattern: F.regexp_extract(path, pattern, 1).try_cast("long")
    return F.struct(number(r"/part-(\d+)[^/]*$").alias("task"), number(r"-c(\d+)[^/]*$").alias("file"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens``, and ``ids_crc32`` over its ids as little-endian 32-bit integers.

    Files are decoded one by one, so none should outgrow a task; ``start`` adds up totals
    per file, never the documents of the whole table."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task, file, content in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                before = 0
                for doc_ids, counts, ids in unpack_frames(content.as_py()):
                    ends = np.cumsum(counts)
                    wide = ids.astype("<u4")
                    sums = [zlib.crc32(wide[e - n : e].tobytes()) for e, n in zip(ends.tolist(), counts.tolist())]
                    yield pa.record_batch(
                        [
                            pa.array([task] * len(doc_ids), pa.int64()),
                            pa.array([file] * len(doc_ids), pa.int64()),
                            pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID),
                            pa.array(before + ends - counts, pa.int64()),
                            pa.array(counts, pa.int64()),
                            pa.array(sums, pa.int64()),
                        ],
                        ["task", "file", "doc_id", "within", "n_tokens", "ids_crc32"],
                    )
                    before += int(ends[-1]) if len(ends) else 0

    # Task numbers follow the id ranges.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = cut_lineage(
        files.select(file_place(F.col("path")).alias("at"), "content").select("at.*", "content").mapInArrow(
            documents, "task long, file long, doc_id long, within long, n_tokens long, ids_crc32 long"
        )
    )
    earlier = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("task", "file").agg(F.sum("n_tokens").alias("tokens"))
    offsets = totals.select("task", "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    # One row per file.
    return rows.join(F.broadcast(offsets), ["task", "file"]).select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
