import random
import zlib

import pytest

from ledgerlens.llm import sharding


def test_best_fit_chooses_the_tightest_shard():
    draw = random.Random(5)
    for _ in range(50):
        sizes = [draw.randrange(0, 60) for _ in range(draw.randrange(1, 60))]
        found, rooms = sharding.best_fit(sizes, 60), []
        for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
            fitting = sorted((room, n) for n, room in enumerate(rooms) if room >= sizes[k])
            if not fitting:
                rooms.append(60)
            n = fitting[0][1] if fitting else len(rooms) - 1
            rooms[n] -= sizes[k]
            assert found[k] == n


def test_even_fit_never_opens_more_shards():
    draw = random.Random(6)
    for shards in (1, 3, 16):
        sizes = [draw.randrange(1, 2000) for _ in range(900)]
        found = sharding.even_fit(sizes, shards)
        loads = [sum(s for s, f in zip(sizes, found) if f == n) for n in range(shards)]
        assert max(found) < shards and max(loads) - min(loads) < 0.01 * sum(sizes) / shards
    assert sharding.even_fit([], 4) == []
    assert max(sharding.even_fit([100, 1, 1], 2)) == 1


def check(rows, texts, shards):
    assert len(rows) == len(texts)
    slots, homes = {}, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert 0 <= r["shard"] < shards and homes.setdefault(text, r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sum(r["size"] for r in rows if r["shard"] == n) for n in range(shards)]


def test_shards_of_odd_documents(odd_docs, no_docs):
    check(sharding.shard(odd_docs, 4, block_rows=3).collect(), {r["doc_id"]: r["text"] for r in odd_docs.collect()}, 4)
    assert sharding.shard(no_docs).collect() == []


@pytest.mark.parametrize("lots", [4, 512])
def test_shards_of_a_corpus(corpus, monkeypatch, lots):
    """Few lots stand for a corpus of far more documents than lots."""
    monkeypatch.setattr(sharding, "LOTS", lots)
    rows = sharding.shard(corpus.select("doc_id", "text"), 5).collect()
    loads = check(rows, {r["doc_id"]: r["text"] for r in corpus.collect()}, 5)
    assert max(loads) - min(loads) < (0.5 if lots == 4 else 0.05) * sum(loads) / 5
