"""Detection of periodic runs: stretches of text whose words repeat with a fixed period.

Texts are cut into aligned blocks of B words, for B = 2, 4, 8 and so on.  A run whose period
lies between 2B and 4B words holds at least one whole block that occurs again one period
later.  The sum of squared differences between a block and every place of the window behind
it is a convolution, taken by a number-theoretic transform in whole numbers; where the sum
is 0 the block occurs again.  Each such distance seeds an extension to both sides.

The sums are taken modulo a prime.  An occurrence always gives 0, and should a multiple of
the prime ever look like one, the extension refutes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import BLANKS, body

LEAST = 12  # words in a run, and two periods at least
PRIME = 2_013_265_921  # 15 * 2**27 + 1, with 31 as a generator
_P = np.uint64(PRIME)
_CELLS = 1 << 19  # numbers transformed together


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P  # several times as fast as the remainder operator


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of that order."""
    root = pow(31, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(powers):  # each step doubles the powers known
        powers[done : 2 * done] = _mod(powers[:done] * np.uint64(pow(root, done, PRIME)))
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    n = rows.shape[1]
    while n > 1:
        pairs = rows.reshape(rows.shape[0] if n == rows.shape[1] else -1, 2, n // 2)
        a, b = pairs[:, 0], pairs[:, 1]
        rows_next = np.empty_like(pairs)
        rows_next[:, 0] = _mod(a + b)
        rows_next[:, 1] = _mod((a + _P - b) * _roots(n, False))
        rows = rows_next.reshape(rows.shape)
        n //= 2
    return rows


def _back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``."""
    size, n = rows.shape[1], 2
    while n <= size:
        pairs = rows.reshape(-1, 2, n // 2)
        a, b = pairs[:, 0], _mod(pairs[:, 1] * _roots(n, True))
        rows_next = np.empty_like(pairs)
        rows_next[:, 0] = _mod(a + b)
        rows_next[:, 1] = _mod(a + _P - b)
        rows = rows_next.reshape(rows.shape)
        n *= 2
    return _mod(rows * np.uint64(pow(size, -1, PRIME)))


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The sum of squared differences, modulo the prime, between each row of ``blocks`` and
    every place where it fits into the same row of ``windows``."""
    width, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    first, second = np.zeros((2, len(blocks), size), np.uint64)
    first[:, :width] = blocks[:, ::-1]  # backwards, so that the product of both lines them up
    second[:, : windows.shape[1]] = windows
    # What wraps around lands before the first place that counts.
    products = _back(_mod(_transform(first) * _transform(second)))[:, width - 1 : width - 1 + places]
    upto = np.cumsum(_mod(second * second), axis=1)  # far below 2**64
    squares = upto[:, width - 1 : width - 1 + places].copy()
    squares[:, 1:] -= upto[:, : places - 1]
    own = _mod(_mod(first * first).sum(axis=1))
    return _mod(_mod(squares) + own[:, None] + np.uint64(2) * (_P - products))


def _again(sorted_keys: np.ndarray, keys: np.ndarray, low: int, high: int) -> np.ndarray:
    """Whether the same word occurs at a distance in [low, high) behind each key's place."""
    at = np.searchsorted(sorted_keys, keys + low)
    return sorted_keys[np.minimum(at, len(sorted_keys) - 1)] - keys - low < high - low if len(sorted_keys) else at > 0


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs in texts laid end to end, as rows (start, length, period) by start and then
    period.  ``words`` numbers equal words alike, and ``bounds`` cuts the texts."""
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Words of different texts never match: each text gets numbers of its own.
    _, ids = np.unique(text * (int(words.max(initial=0)) + 1) + words, return_inverse=True)
    longest = int(np.diff(bounds).max(initial=0))
    ids = np.concatenate([ids, np.arange(n, n + 1)])  # no word equals the one behind the end
    reach = n + 4 * longest + 8
    keys = ids[:n] * reach + np.arange(n)
    by_word = np.sort(keys)
    runs = np.zeros((0, 3), np.int64)
    width = 2
    low, high = 1, 8  # short runs have at least 12 words, which the shortest blocks rely on
    while 2 * low <= longest:
        blocks = _candidates(keys, by_word, n, width, low, high)
        known = runs[runs[:, 2] <= width]
        covered = np.zeros(n + 1, np.int64)
        np.maximum.at(covered, known[:, 0], known[:, 0] + known[:, 1])
        covered = np.maximum.accumulate(covered)  # how far a run with a shorter period goes on
        blocks = blocks[covered[blocks] < blocks + high - 1 + width]
        seeds = [np.zeros((0, 2), np.int64)]
        some = max(1, _CELLS // (high + width))
        for i in range(0, len(blocks), some):
            part = blocks[i : i + some]
            window = np.minimum(part[:, None] + np.arange(low, high - 1 + width), n)
            found = mismatches(ids[part[:, None] + np.arange(width)].astype(np.uint64), ids[window].astype(np.uint64))
            row, place = np.nonzero(found == 0)
            seeds.append(np.column_stack([place + low, part[row]]))
        seeds = np.concatenate(seeds)
        # Within a run a block also occurs at multiples of its period; those seed nothing new.
        seeds = seeds[covered[seeds[:, 1]] < seeds.sum(axis=1) + width]
        runs = np.concatenate([runs, _extended(ids, seeds, width)])
        width, low, high = 2 * width, high, 2 * high
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _candidates(keys: np.ndarray, by_word: np.ndarray, n: int, width: int, low: int, high: int) -> np.ndarray:
    """Starts of the blocks all of whose words occur again at a distance in [low, high), as
    they must where the block does."""
    blocks = np.arange(0, n - width + 1, width)
    done = 0
    while done < width and len(blocks):
        upto = min(width, max(1, 2 * done))
        places = blocks[:, None] + np.arange(done, upto)
        blocks = blocks[_again(by_word, keys[places], low, high).all(axis=1)]
        done = upto
    return blocks


def _extended(ids: np.ndarray, seeds: np.ndarray, width: int) -> np.ndarray:
    """The runs around seeds (distance, start of the block)."""
    if not len(seeds):
        return np.zeros((0, 3), np.int64)
    seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
    # Neighbouring blocks at the same distance belong together.
    chained = (np.diff(seeds[:, 0]) == 0) & (np.diff(seeds[:, 1]) == width)
    first = seeds[np.concatenate([[True], ~chained])]
    last = seeds[np.concatenate([~chained, [True]]), 1]
    period, start, end = first[:, 0], first[:, 1].copy(), last + width
    some = max(1, _CELLS // width)
    step = np.arange(width)
    for i in range(0, len(first), some):
        part = slice(i, i + some)
        q = period[part, None]
        # The blocks before and behind do not match as a whole, so the ends lie within them.
        back = start[part, None] - 1 - step
        same = (back >= 0) & (ids[np.maximum(back, 0)] == ids[np.maximum(back, 0) + q])
        start[part] -= np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        on = np.minimum(end[part, None] + step, len(ids) - 1)
        beyond = np.minimum(on + q, len(ids) - 1)
        same = (ids[on] == ids[beyond]) & (on < beyond)
        end[part] += np.where(same.all(axis=1), width, np.argmin(same, axis=1))
    length = end + period - start
    found = np.unique(np.column_stack([start, length, period])[length >= np.maximum(LEAST, 2 * period)], axis=0)
    return found[[_primitive(ids[s : s + 2 * q], q) for s, _, q in found.tolist()]] if len(found) else found


def _primitive(two: np.ndarray, period: int) -> bool:
    """Whether two periods of a run repeat with no shorter period."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if np.array_equal(two[shorter:], two[:-shorter]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def collapse(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 4 << 20) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to its first period.

    Columns: ``doc_id``, ``runs`` (start, length and period in words, by start and period)
    and ``collapsed``, the words that stay, joined by single blanks.  Words end at blanks.  A
    run has at least 12 words and two periods, and no neighbouring word carries it on.  A
    NULL or empty text has no runs and stays empty; repeated rows are treated alike."""

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.asarray(pc.binary_length(batch.column(1))), dtype=np.int64)
            first = 0
            while first < len(batch):  # some megabytes at a time, a longer text alone
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + chunk_bytes, "right")))
                part = batch.slice(first, last - first)
                yield pa.record_batch([part.column(0), *_collapsed(part.column(1))], ["doc_id", "runs", "collapsed"])
                first = last

    rows = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        collapsed, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many runs every document has, the longest of them (the first of equally long
    ones; NULLs without a run), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse(docs, id_col=id_col, text_col=text_col).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    split = pc.split_pattern_regex(pc.utf8_trim(texts.cast(pa.large_string()), BLANKS), f"[{BLANKS}]+")
    words, bounds = split.flatten(), np.asarray(split.offsets, np.int64) - split.offsets[0].as_py()
    # An empty text still gives one empty word.
    empty = np.asarray(pc.equal(pc.binary_length(words), 0))
    words = words.filter(pa.array(~empty))
    bounds = bounds - np.concatenate([[0], np.cumsum(empty)])[bounds]
    runs = find_runs(np.asarray(words.dictionary_encode().indices, np.int64), bounds)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    upto = np.concatenate([[0], np.cumsum(kept)])[bounds]
    left = pa.LargeListArray.from_arrays(pa.array(upto, pa.int64()), words.filter(pa.array(kept)))
    of = np.searchsorted(bounds, runs[:, 0], "right") - 1
    table = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - bounds[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
    )
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(bounds))), pa.int32()), table)
    return found, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
