"""Periodic runs against a search through all periods.  The texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm import periodic


def searched(words):
    """Every run, by trying all periods at all places."""
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        start = None
        for i in range(n - q + 1):
            same = i < n - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + q - start
                piece = words[start : start + length]
                shorter = any(piece[p:] == piece[:-p] for p in range(1, q))
                if length >= max(12, 2 * q) and not shorter:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    words = [draw.choice("abcdef" if draw.random() < 0.5 else "ab") for _ in range(draw.randrange(0, 90))]
    for _ in range(draw.randrange(0, 4)):
        period = [draw.choice("abcdefghij") for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 32, 33, 40]))]
        at, times = draw.randrange(0, len(words) + 1), draw.choice([2, 2.5, 3, 7])
        words[at:at] = (period * 8)[: int(len(period) * times)]
    return words


def test_mismatches_are_sums_of_squares():
    draw = np.random.default_rng(2)
    for width, window in ((2, 8), (4, 11), (8, 23)):
        a, b = draw.integers(0, 900, (5, width)), draw.integers(0, 900, (5, window))
        wanted = [[((x - y[k : k + width]) ** 2).sum() for k in range(window - width + 1)] for x, y in zip(a, b)]
        assert periodic.mismatches(a.astype(np.uint64), b.astype(np.uint64)).tolist() == np.array(wanted).tolist()


def test_runs_equal_a_full_search():
    draw = random.Random(4)
    texts = [made_up(draw) for _ in range(400)] + [["x"] * 300, ["x", "y"] * 40 + ["x"] * 11, [], ["x"] * 11, ["x"] * 12]
    bounds = np.cumsum([0, *map(len, texts)])
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    runs = periodic.find_runs(numbers, bounds).tolist()
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert [(s - start, n, q) for s, n, q in runs if start <= s < end] == searched(text)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    made = {k: " ".join(made_up(draw)) for k in range(60)}
    return made | {100: None, 101: "", 102: " \n", 103: "\tab  c\r\n" * 9, 104: "é ü " * 20_000, 105: "x" * 100_000}


@pytest.mark.parametrize("chunk_bytes", [1, 4 << 20])
def test_collapsed_texts(spark, texts, chunk_bytes):
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, runs string").repartition(3)
    found = periodic.collapse(docs, chunk_bytes=chunk_bytes).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        words = (texts[r["doc_id"]] or "").split()
        runs = [(0, 40_000, 2)] if r["doc_id"] == 104 else searched(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(run) for run in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "c " * 16 + "d"), (2, "a")], "doc_id long, text string")
    one, two = (tuple(r) for r in periodic.report(docs).orderBy("doc_id").collect())
    assert one[:6] == (1, 2, 0, 16, 2, 8000) and two[:6] == (2, 0, None, None, None, None)
    assert one[6] == hashlib.sha256(b"0,16,2\n16,16,1\n").hexdigest() and two[6] == hashlib.sha256(b"").hexdigest()
    assert one[7] == hashlib.sha256(b"a b c d").hexdigest() and two[7] == hashlib.sha256(b"a").hexdigest()


def test_no_documents(no_docs):
    assert periodic.collapse(no_docs).collect() == []
