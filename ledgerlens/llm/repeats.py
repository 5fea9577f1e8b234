"""Long passages that repeat within or across documents, found with a growing index of anchors.

A suffix array of every byte of a corpus would be far larger than the corpus.  The index is
sparse instead: of the suffixes that start in any stretch of ``least`` bytes it holds the
one whose first bytes hash lowest.  Equal stretches choose equal suffixes, so every repeat
of that length shows up among the indexed ones, at about one suffix in 85 bytes.

An entry is an anchor, the hash of the suffix's first bytes, with the block of text whose
stretches chose it.  New batches get tables of their own, sorted by anchor within each file;
tables of equal rank are merged into one of the next, so a corpus of n batches has about
log2(n) tables and each entry is rewritten about log2(n) times.  One scan over all tables
brings equal anchors together.

Where whole blocks are equal nothing else has to be compared.  Only where an anchor stands
in blocks that differ, at the ends of a repeat or around an edit, the bytes of one copy of
each block are fetched and its single stretches compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import rolling
from ledgerlens.llm.text import body, for_join, numbered, only
from ledgerlens.session import new_run_dir

GRAM = 32
_U = np.uint64


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, by doubling."""
    reach, low = 1, values
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - reach :]) if width > reach else low


def blocks(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text number, first stretch, number of stretches, anchor and hash of every block.
    Stretches are ``least`` bytes long, named by their first byte and never leave a text."""
    if len(data) < least:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, _U, _U))
    strings = rolling.Substrings(data)
    starts = np.arange(len(data) - GRAM + 1)
    grams = rolling.mix(strings.hash(slice(0, len(starts)), slice(GRAM, None)))
    # The low half holds the place: of equal hashes the first one wins.
    chosen = _lowest((grams >> _U(32) << _U(32)) | starts.astype(_U), least - GRAM + 1) & _U(0xFFFFFFFF)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(text[: len(chosen)] == text[least - 1 :])
    if not len(whole):
        return blocks(data[:0], bounds, least)
    anchor = chosen[whole].astype(np.int64)
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(whole) != 1)
    at = np.flatnonzero(new)
    first, number = whole[at], np.diff(np.append(at, len(whole)))
    content = rolling.mix(strings.hash(first, first + number + least - 1) + (anchor[at] - first).astype(_U))
    return text[first], first - bounds[text[first]], number, grams[anchor[at]], content


def _hashed(part: pa.RecordBatch | pa.Table, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in its document and hash of every stretch in blocks with their bytes."""
    column = part["bytes"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found: list[tuple[np.ndarray, ...]] = []
    for first, data, bounds in rolling.slices(column):
        number = np.diff(bounds) - least + 1
        row = np.repeat(np.arange(len(number)), number)
        within = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        at = bounds[row] + within
        hashes = rolling.mix(rolling.Substrings(data).hash(at, at + least))
        found.append((first + row, within, hashes))
    row, within, hashes = (np.concatenate(c) for c in zip(*found))
    return row, within + np.asarray(part["start"])[row], hashes


class RepeatIndex:
    """Sorted tables of blocks, written under a folder of their own below the checkpoint
    folder.  ``corpus`` must hold the texts of all batches added so far when asked for
    repeats; ids must be unique and not NULL.

    The blocks around an anchor are compared side by side in one task, or stretch by stretch
    over all tasks if there are more than ``crowd``.  Both find the same."""

    ENTRY = "anchor long, content long, id long, start int, number int"

    def __init__(self, spark: SparkSession, *, least: int = 200, crowd: int = 10_000):
        self.spark, self.least, self.crowd = spark, least, crowd
        self.folder = new_run_dir(spark, "repeats")
        self.levels: list[tuple[int, str]] = []  # rank and path, highest rank first
        self.written = 0

    def _write(self, entries: DataFrame) -> str:
        """Sort the entries of every task and store them: no entry moves between tasks."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        entries.sortWithinPartitions("anchor", "content").write.parquet(path)
        return path

    def _drop(self, path: str) -> None:
        """Remove a table that this index wrote and has merged into another."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def add(self, batch: DataFrame) -> None:
        """Index the rows (id, text) of a new batch."""
        least = self.least

        def entries(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in rows:
                ids = np.asarray(part.column(0))
                for first, data, bounds in rolling.slices(part.column(1)):
                    text, start, number, anchor, content = blocks(data, bounds, least)
                    yield pa.record_batch(
                        [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first + text]),
                         pa.array(start.astype(np.int32)), pa.array(number.astype(np.int32))],
                        ["anchor", "content", "id", "start", "number"],
                    )

        rank, path = 0, self._write(batch.mapInArrow(entries, self.ENTRY))
        while self.levels and self.levels[-1][0] == rank:
            _, older = self.levels.pop()
            both = self.spark.read.parquet(older, path)
            merged = self._write(both.coalesce(max(1, both.rdd.getNumPartitions() // 2)))
            self._drop(older)
            self._drop(path)
            rank, path = rank + 1, merged
        self.levels.append((rank, path))

    def store(self, df: DataFrame) -> DataFrame:
        """Like a checkpoint, at a fraction of the bytes."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def repeats(self, corpus: DataFrame) -> DataFrame:
        """``id``, ``start`` and ``number`` of all runs of stretches that occur elsewhere."""
        entries = self.spark.read.parquet(*[path for _, path in self.levels])
        anchors = entries.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
        shared = for_join(anchors.filter("n > 1").select("anchor"), 1_000_000)
        met = self.store(entries.join(shared, "anchor", "left_semi"))
        kinds = met.groupBy("anchor").agg(
            (F.min("content") != F.max("content")).alias("mixed"), (F.count(F.lit(1)) > self.crowd).alias("crowded")
        )
        met = met.join(for_join(kinds, 1_000_000), "anchor")
        # An anchor that always stands in the same block repeats with all of it.
        uniform = met.filter("NOT mixed").select("id", "start", "number")
        mixed = met.filter("mixed")
        one = F.min(F.struct("id", "start", "number")).alias("one")
        classes = self.store(
            mixed.groupBy("anchor", "content", "crowded").agg((F.count(F.lit(1)) > 1).alias("whole"), one)
        )
        equal = classes.filter("whole").select("anchor", "content")
        whole = mixed.join(equal, ["anchor", "content"], "left_semi").select("id", "start", "number")
        texts = self.store(self._texts(classes.select("anchor", "crowded", "whole", "one.*"), corpus))
        return uniform.union(whole).union(self._within(texts)).union(self._crowded(texts))

    def _texts(self, apart: DataFrame, corpus: DataFrame) -> DataFrame:
        """The given blocks with the bytes that their stretches cover."""
        least = self.least

        def snippets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in rows:
                for first, data, bounds in rolling.slices(part.column(1)):
                    wanted = part.column(2).slice(first, len(bounds) - 1)
                    blocks = pa.RecordBatch.from_struct_array(wanted.flatten())
                    text = np.repeat(np.arange(len(wanted)), np.asarray(wanted.value_lengths()))
                    length = np.asarray(blocks["number"]).astype(np.int64) + least - 1
                    ends = np.cumsum(length)
                    at = np.repeat(bounds[text] + np.asarray(blocks["start"]) - (ends - length), length)
                    offsets = np.concatenate([[0], ends]).astype(np.int32)
                    covered = data[at + np.arange(len(at))]
                    yield pa.record_batch(
                        [blocks["anchor"], blocks["crowded"], blocks["whole"], part.column(0).slice(first).take(pa.array(text)),
                         blocks["start"], pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(covered)])],
                        ["anchor", "crowded", "whole", "id", "start", "bytes"],
                    )

        wanted = apart.groupBy("id").agg(
            F.collect_list(F.struct("anchor", "crowded", "whole", "start", "number")).alias("blocks")
        )
        rows = only(corpus, apart.select("id")).join(wanted, "id").select("id", "text", "blocks")
        return rows.mapInArrow(
            snippets, "anchor long, crowded boolean, whole boolean, id long, start int, bytes binary"
        )

    def _within(self, texts: DataFrame) -> DataFrame:
        """Runs of repeated stretches around anchors with few enough blocks to lie side by
        side in a task.  Equal stretches share their anchor, so no other task knows more."""
        least = self.least

        def runs(part: pa.Table) -> pa.RecordBatch:
            row, start, hashes = _hashed(part, least)
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            twice = np.zeros(len(row), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            at = np.flatnonzero(twice & ~np.asarray(part["whole"])[row])
            begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
            number = np.diff(np.append(begins, len(at)))
            at = at[begins]
            ids = part["id"].combine_chunks().take(pa.array(row[at]))
            return pa.record_batch(
                [ids, pa.array(start[at].astype(np.int32)), pa.array(number.astype(np.int32))], ["id", "start", "number"]
            )

        def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rest = None
            for part in parts:
                if not part.num_rows:
                    continue
                table = pa.Table.from_batches([part])
                table = pa.concat_tables([rest, table]) if rest is not None else table
                anchors = np.asarray(table["anchor"])
                last = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if last:
                    yield runs(table.slice(0, last))
                rest = table.slice(last)
            if rest is not None:
                yield runs(rest)

        few = texts.filter("NOT crowded").select("anchor", "whole", "id", "start", "bytes")
        return few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            compare, "id long, start int, number int"
        )

    def _crowded(self, texts: DataFrame) -> DataFrame:
        """The same around anchors with any number of blocks: their stretches are spread
        and counted one by one."""
        least = self.least

        def single(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                if part.num_rows:
                    row, start, hashes = _hashed(part, least)
                    at = pa.array(row)
                    yield pa.record_batch(
                        [pa.array(hashes.view(np.int64)), part["id"].take(at), pa.array(start.astype(np.int32)),
                         part["whole"].take(at)],
                        ["hash", "id", "start", "whole"],
                    )

        many = texts.filter("crowded").select("whole", "id", "start", "bytes")
        stretches = self.store(many.mapInArrow(single, "hash long, id long, start int, whole boolean"))
        twice = stretches.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("hash")
        found = stretches.filter("NOT whole").join(for_join(twice, 1_000_000), "hash", "left_semi")
        return found.select("id", "start", F.lit(1).alias("number"))


def remove_repeats(
    docs: DataFrame, *, least: int = 200, batches: int = 2, crowd: int = 10_000, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without the bytes of its UTF-8 text that lie in a string of ``least``
    bytes starting anywhere else too, in another document or the same one.

    Returns id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``spans`` (their
    start and end) and ``kept`` (binary, the rest joined).  All copies of a passage go.
    NULL texts are empty.  Every row is a document of its own, also where ids repeat or are
    NULL.  The documents enter the index in ``batches`` parts; the result does not depend on
    them.
    """
    rows = numbered(docs.select(F.col(id_col).cast("long").alias("name"), body(text_col).alias("text")))
    rows = rows.select(F.col("_row").alias("id"), "text", "name")
    index = RepeatIndex(docs.sparkSession, least=least, crowd=crowd)
    for k in range(batches):
        index.add(rows.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == k))  # by id: the order is of no account
    runs = index.repeats(rows).groupBy("id").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
    runs = index.store(runs)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for part in parts:
            out: list[list] = [[], [], [], []]
            for k in range(part.num_rows):
                data = np.frombuffer((part.column(1)[k].as_py() or "").encode(), np.uint8)
                runs = part.column(2)[k].values
                change = np.zeros(len(data) + 1, np.int64)
                if runs is not None and len(runs):
                    start, number = (np.asarray(c) for c in runs.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + number + least - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                out[0].append(len(data))
                out[1].append(int(gone.sum()))
                out[2].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                out[3].append(data[~gone].tobytes())
            yield pa.record_batch(
                [part.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                 pa.array(out[2], pa.list_(span)), pa.array(out[3], pa.binary())],
                ["id", "n_bytes", "n_removed", "spans", "kept"],
            )

    # Texts without a repeat need not meet the list of runs, if that can be told beforehand.
    touched = only(rows, runs.select("id"))
    if touched is rows:
        marked = rows.join(runs, "id", "left")
    else:
        others = rows.join(F.broadcast(runs.select("id")), "id", "left_anti")
        marked = touched.join(runs, "id").unionByName(others, allowMissingColumns=True)
    clean = marked.select("name", "text", "runs").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
    )
    return clean.select(
        F.col("id").alias(id_col), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "spans", "kept"
    )
