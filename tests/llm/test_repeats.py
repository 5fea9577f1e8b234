"""Repeated passages against a table of all substrings."""

import collections
import random

import pytest

from ledgerlens.llm import repeats


def _kept(texts, least):
    seen = collections.Counter(t[i : i + least] for t in texts.values() for i in range(len(t) - least + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - least + 1):
            if seen[t[k : k + least]] > 1:
                gone[k : k + least] = b"\1" * least
        spans = [k for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1])]
        out[i] = (len(t), sum(gone), len(spans), bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.fixture(scope="module")
def mosaic(spark):
    """Texts made up of shared passages in many orders, cut at random places."""
    rng = random.Random(8)
    parts = ["".join(rng.choices("abcé \n", k=rng.choice([150, 190, 210, 230, 400, 900]))) for _ in range(20)]
    rows = []
    for i in range(80):
        text = "".join(p[rng.randrange(60) :] for p in rng.sample(parts, 3)) + "".join(rng.choices("xyz", k=100))
        at = rng.randrange(len(text))
        rows.append((i, text[:at] + "#" + text[at:] if i % 3 else text))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


@pytest.mark.parametrize(
    "name, batches, crowd",
    [("mosaic", 1, 10_000), ("mosaic", 5, 12), ("mosaic", 2, 0), ("odd_docs", 2, 10_000), ("corpus", 2, 10_000)],
)
def test_removed_bytes_match_all_substrings(request, name, batches, crowd):
    docs = request.getfixturevalue(name)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.select("doc_id", "text").collect()}
    rows = repeats.remove_repeats(docs, batches=batches, crowd=crowd).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert got == _kept(texts, 200)


def test_ids_may_repeat_or_be_missing(spark):
    """Rows made up for the test: a passage shared with a row without an id, and an id with two texts."""
    rng = random.Random(2)
    one, two, three = ("".join(rng.choices("abcdefgh", k=300)) for _ in range(3))
    rows = [(1, one + "#"), (None, "%" + one), (2, "short"), (2, three + two), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = collections.Counter((r["doc_id"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect())
    assert got == collections.Counter([(1, b"#"), (None, b"%"), (2, b"short"), (2, three.encode()), (3, b"")])


def test_empty_table_and_levels(spark, no_docs, mosaic):
    assert repeats.remove_repeats(no_docs).count() == 0
    index = repeats.RepeatIndex(spark)
    rows = mosaic.withColumnRenamed("doc_id", "id")
    for k in range(6):
        index.add(rows.filter(f"id % 6 = {k}"))
    assert [rank for rank, _ in index.levels] == [2, 1]
