"""Token files, packing and archives: round trips and comparisons with plain Python."""

import collections
import hashlib
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import idcoder, packing, tokenfile, warc
from ledgerlens.llm.tokens import TokenEncoder, vocabulary_path
from ledgerlens.session import new_run_dir


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(vocabulary_path(), remember=3000)


@pytest.fixture(scope="module")
def plain():
    """The tokenizer as the library loads it."""
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(params=["odd", "corpus"])
def docs(request, odd_docs, corpus):
    return odd_docs if request.param == "odd" else corpus


def _ids(plain, docs, end):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    return {i: plain.encode(t, add_special_tokens=False).ids + [end] for i, t in texts.items()}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


#: Texts made up to join white space of several kinds with words.
PARTS = [*"ab'.1 \n\t\r\x0b\x1c\x85\xa0 　é日", "<|endoftext|>"]


@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join) | st.none(), max_size=8))
@settings(max_examples=100, deadline=None)
def test_words_encode_as_whole_texts_do(encoder, plain, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("n", [0, 1, idcoder.BLOCK, idcoder.BLOCK + 1, 3 * idcoder.BLOCK - 7])
@pytest.mark.parametrize("top", [1, 3, 300, 65536])
def test_coder_round_trip(n, top):
    ids = np.random.default_rng(n + top).integers(0, top, n).astype(np.uint16)
    blocks = idcoder.encode(ids)
    assert np.array_equal(idcoder.decode(blocks, n), ids)
    if n > idcoder.BLOCK:  # blocks are independent of each other
        assert np.array_equal(idcoder.decode(blocks[1:], n - idcoder.BLOCK), ids[idcoder.BLOCK :])


def test_damage_is_noticed():
    ids = np.arange(500, dtype=np.uint16)
    frame = tokenfile.pack_frame(np.array([7]), np.array([500]), ids) + b"\n"
    (docs, counts, back), = tokenfile.unpack_frames(frame)
    assert (docs.tolist(), counts.tolist(), back.tolist()) == ([7], [500], ids.tolist())
    broken = bytearray(frame)  # a byte changed on purpose
    broken[-200] ^= 255
    with pytest.raises(ValueError):
        list(tokenfile.unpack_frames(bytes(broken)))


def test_token_files_round_trip(spark, docs, plain):
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(docs, path, vocabulary_path())
    got = {r["doc_id"]: tuple(r)[1:] for r in tokenfile.read_tokens(spark, path).collect()}
    start, want = 0, {}
    for i, ids in sorted(_ids(plain, docs, 0).items()):
        want[i] = (start, len(ids), _crc(ids))
        start += len(ids)
    assert got == want


def test_files_are_ordered_by_number(spark):
    names = ["part-99999-x-c000.txt", "part-100000-x-c000.txt", "part-100000-x-c001.txt", "part-100001-x-c000.txt"]
    df = spark.createDataFrame([(f"file:/a/part-7/{n}",) for n in names[::-1]], "path string")
    assert [r[0].rsplit("/")[-1] for r in df.orderBy(tokenfile.file_place(df["path"])).collect()] == names


def test_small_frames_and_files(spark, odd_docs, plain, monkeypatch):
    monkeypatch.setattr(tokenfile, "_FRAMES", 1)
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(odd_docs.union(odd_docs), path, vocabulary_path())
    starts = sorted(tuple(r)[1:3] for r in tokenfile.read_tokens(spark, path).collect())
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:])) and len(starts) == 2 * odd_docs.count()


def test_packed_ids_give_the_texts_back(odd_docs, plain):
    rows = packing.pack(odd_docs.union(odd_docs), vocabulary_path(), with_ids=True, group_docs=100).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        assert len(sequences[r["sequence_id"]]) == r["offset"] and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]] += r["ids"]
    assert max(map(len, sequences.values())) <= 1024
    texts = collections.Counter()
    for doc, pieces in itertools.groupby(sorted(rows, key=lambda r: (r["doc_id"], r["piece"], r["start"])), lambda r: r["doc_id"]):
        ids = [i for r in list(pieces)[::2] for i in r["ids"]]  # both copies are alike
        assert ids.pop() == 2
        texts[doc, plain.decode(ids, skip_special_tokens=False)] += 1
    assert texts == {(r["doc_id"], r["text"] or ""): 1 for r in odd_docs.collect()}


def test_packing_is_gapless_and_tight(docs, plain):
    rows = packing.pack(docs, vocabulary_path(), group_docs=150).collect()
    want = _ids(plain, docs, 2)
    sequences, per_doc = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        per_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert per_doc.keys() == want.keys()
    for i, pieces in per_doc.items():
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces)):
            assert (piece, start) == (k, at) and crc == _crc(want[i][at : at + length])
            assert k == 0 or length == 1024
            at += length
        assert at == len(want[i])
    assert len(sequences) <= 1.03 * sum(map(len, want.values())) / 1024 + 3


OPEN = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.fixture
def pages(spark, small_dir):
    #: Pages made up to hold record openings, equal payloads and nothing at all.
    odd = [OPEN, OPEN * 40, OPEN * 40, None, "", "\r\n\r\n", "é" * 600, "é" * 600, "é" * 600, "WARC/1.0\r\n", "x\r\n\r\nWARC/1.0\r\n"]
    rows = [(10**6 + i, None if i == 3 else f"u{i}\r\nX: y", t, "extra") for i, t in enumerate(odd)]
    given_pages = spark.read.parquet(f"{small_dir}/pages.parquet").selectExpr("*", "'extra' AS header")
    return spark.createDataFrame(rows, given_pages.schema).union(given_pages)


@pytest.mark.parametrize("split", ["128m", "20k"])
def test_archive_round_trip(spark, pages, split):
    path = new_run_dir(spark, "warc")
    warc.write_archive(pages.repartition(3), path)
    if split != "128m":  # the same archives uncompressed, so that tasks share a file
        plain = new_run_dir(spark, "plain")
        spark.read.option("lineSep", "\0").text(path).selectExpr("left(value, length(value) - 4)").coalesce(
            2).write.option("lineSep", "\r\n\r\n").text(plain)
        path = plain
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = warc.read_archive(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    texts = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[t if len(t) >= 1000 else (i, t)].append(i)
    stored = {i: max(members) for members in groups.values() for i in members}
    seen = set()
    for r in rows:
        head = dict(x.split(": ", 1) for x in r["header"].split("\r\n"))
        i = int(head["WARC-Record-ID"][10:-1])
        seen.add(i)
        assert head["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(texts[i]).hexdigest()
        if stored[i] == i:
            assert head["WARC-Type"] == "response" and bytes(r["payload"]) == texts[i]
        else:
            assert head["WARC-Type"] == "revisit" and head["WARC-Refers-To"] == f"<urn:page:{stored[i]}>"
    assert seen == texts.keys() and len(rows) == len(texts)


def test_records_survive_another_split(spark, tmp_path):
    """The files may be split elsewhere each time they are read.  The archive is of version 1.1."""
    record = lambda k: f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {k}\r\n\r\n{'x' * k}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes("".join(record(k) for k in range(1, 900, 18)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    try:
        records = warc.read_archive(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        assert sorted(len(r["payload"]) for r in records.collect()) == list(range(1, 900, 18))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_whole_records_are_not_shuffled(spark, pages, tmp_path):
    """Only pieces of payloads that hold an opening line have to move between tasks."""
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the archive were large
    try:
        plan = warc.read_archive(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(_row" not in plan


@pytest.mark.parametrize("damage", [lambda t: "x" + t, lambda t: t + "x", lambda t: t.replace("Length: 5", "Length: 4", 1)])
def test_damaged_archives_are_refused(spark, tmp_path, damage):
    (tmp_path / "a.warc").write_bytes(damage(OPEN * 3).encode())  # damaged on purpose
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_tables(spark, no_docs):
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(no_docs, path, vocabulary_path())
    assert tokenfile.read_tokens(spark, path).count() == 0
    assert packing.pack(no_docs, vocabulary_path()).count() == 0
    path = new_run_dir(spark, "warc")
    warc.write_archive(no_docs.selectExpr("doc_id AS page_id", "id AS url", "text AS html"), path)
    assert warc.read_archive(spark, path).count() == 0
    assert os.path.isdir(path.removeprefix("file:"))
