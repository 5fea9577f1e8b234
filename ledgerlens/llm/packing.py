"""Best-fit packing of documents into token sequences of a fixed length.

Only documents longer than a sequence are cut, into full sequences and a shorter first
piece.  Pieces are placed by the sum-of-squares rule: with N(g) open sequences that have
room for g more tokens, a piece goes where the sum of all N(g)^2 becomes smallest, which
keeps many different gaps open and so fits later pieces exactly.

Packing runs in groups of about ``group_docs`` documents, drawn by a hash.  Each group
wastes at most a few sequences, so their number hardly depends on the grouping, while no
task ever sees more than one group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import body
from ledgerlens.llm.tokens import TokenEncoder, portions
from ledgerlens.session import cut_lineage

_TEXT_BYTES, _WORDS = 4 << 20, 600_000  # encoded at a time, and words remembered
_LEAN_BYTES, _LEAN_WORDS = 1 << 20, 200_000  # the same where ids are carried along, which take memory too


def place(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, none longer than ``room``.

    Longer pieces are placed first."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    count = np.zeros(room + 1, np.int64)  # open sequences by gap; a full one is closed
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    total = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        if need == room:
            bins[k], total = total, total + 1
            continue
        # Moving a sequence from gap g to g - need changes the sum of squares by
        # 2 * (N(g - need) - N(g) + 1); closing one only removes it.
        change = 2 * (count[: room - need + 1] - count[need:] + 1)
        change[0] = 1 - 2 * count[need]
        change[count[need:] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        if count[best + need]:
            gap = best + need
            number = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, number, total = room, total, total + 1
        bins[k], offsets[k] = number, room - gap
        if gap > need:
            count[gap - need] += 1
            open_bins[gap - need].append(number)
    return bins, offsets


_CUT = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, vocabulary: str, *, room: int = 1024, end_id: int = 2, with_ids: bool = False,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start`` (its document's ids
    before it), ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit integers, and
    the ``ids`` themselves, as little-endian 16-bit integers, if wanted."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, words = (_LEAN_BYTES, _LEAN_WORDS) if with_ids else (_TEXT_BYTES, _WORDS)
        encoder = TokenEncoder.shared(vocabulary, words)
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left behind
        for batch in (part for whole in batches for part in portions(whole, 1, size)):
            ids, counts = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            parts = -(-counts // room)
            doc = np.repeat(np.arange(len(counts)), parts)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            first = counts - (parts - 1) * room
            start = np.where(number == 0, 0, first[doc] + (number - 1) * room)
            length = np.where(number == 0, first[doc], room)
            at = (np.cumsum(counts) - counts)[doc] + start
            sums = [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:  # two bytes each; the pieces lie end to end
                ends = np.concatenate([[0], np.cumsum(2 * length)]).astype(np.int32)
                columns.append(pa.Array.from_buffers(
                    pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u2"))]
                ))
                names.append("ids")
            yield pa.record_batch(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), body(text_col).alias("text"))
    return rows.mapInArrow(pieces, _CUT + (", ids binary" if with_ids else ""))


def pack(docs: DataFrame, vocabulary: str, *, room: int = 1024, end_id: int = 2, group_docs: int = 25_000,
         with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with the ``sequence_id`` it goes to and its ``offset`` there.

    With ``with_ids`` the pieces also carry their token ids, and those of a sequence follow
    one another; the groups are then a tenth as large.  A NULL or empty text is one piece
    holding the end id alone.  Repeated rows are separate documents."""
    cut_up = cut(docs, vocabulary, room=room, end_id=end_id, with_ids=with_ids, id_col=id_col, text_col=text_col)
    # The stored row numbers deal equal documents to different groups.
    parts = cut_lineage(cut_up.withColumn("row", F.monotonically_increasing_id()))
    groups = max(1, -(-parts.filter("piece = 0").count() // (group_docs // 10 if with_ids else group_docs)))

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        number, offset = place(rows["length"].to_numpy(), room)
        rows = rows.drop_columns(["part", "row"])
        rows = rows.append_column("sequence_id", pa.array(number * groups + key[0].as_py()))
        rows = rows.append_column("offset", pa.array(offset))
        if not with_ids:
            return rows
        rows = rows.take(pa.array(np.lexsort((offset, number)))).combine_chunks()
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<u2").astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(rows["length"].to_numpy())]).astype(np.int32)
        return rows.set_column(rows.column_names.index("ids"), "ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))

    part = F.pmod(F.xxhash64("row", "ids_crc32"), F.lit(groups)).alias("part")
    return parts.select("*", part).groupBy("part").applyInArrow(
        packed, _CUT + (", ids array<int>" if with_ids else "") + ", sequence_id long, offset long"
    )
