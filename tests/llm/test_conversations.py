"""Conversation repair against a search through all edits.  All turns are made up."""

import hashlib
import itertools
import random

import pytest

from ledgerlens.llm import conversations as cv

SOUND = {""} | {s + "ua" * n for s in ("", "s") for n in range(1, 9)}


def ordered(turns):
    return sorted(((" " if r is None else r, " " if t is None else t, n) for n, r, t in turns),
                  key=lambda x: (x[2] is not None, x[2] or 0, x[0], x[1]))


def searched(turns):
    """Faults, and the cheapest repair among all edits with up to two insertions in a row."""
    seen, rows = set(), []
    for role, text, _ in ordered(turns):
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    ways = {("", "", ()): 0}  # letters, initials, turns
    for role, text, fault in rows:
        ways = _insert(ways)
        further = {}
        for (letters, initials, left), cost in ways.items():
            options = [("D", "", None, 3)]
            if fault in ("", "truncated"):
                more = int(fault == "truncated")
                options += [("K", role[:1] or "-", role, more)]
                options += [("R", r[0], r, 2 + more) for r in ("user", "assistant")]
            for letter, initial, new, price in options:
                found = initials + initial
                if any(s.startswith(found) for s in SOUND):
                    kept = left if new is None else (*left, f"{new}:{text}")
                    further[letters + letter, found, kept] = min(cost + price, further.get((letters + letter, found, kept), 99))
        ways = further
    ways = _insert(ways)
    cost, letters, left = min((c, l, t) for (l, i, t), c in ways.items() if i in SOUND)
    return [f for *_, f in rows], cost, letters, "\n".join(left)


def _insert(ways):
    for _ in range(2):
        for (letters, initials, left), cost in list(ways.items()):
            for role in ("user", "assistant"):
                if letters[-2:] != "II" and any(s.startswith(initials + role[0]) for s in SOUND):
                    ways.setdefault((letters + "I", initials + role[0], (*left, f"{role}:")), cost + 2)
    return ways


def made_up(seed, most=5):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "And then", " ", "", None, "Why?", "Yes."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    return [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, most))]


@pytest.fixture(scope="module")
def talks():
    return {k: made_up(k) for k in range(80)}


def check(rows, talks):
    assert {r["conv_id"] for r in rows} == set(talks) and len(rows) == len(talks)
    for r in rows:
        turns = talks[r["conv_id"]]
        faults, cost, audit, text = searched(turns)
        numbers = {n for n, *_ in turns if n is not None}
        initials = [role[:1] for role, *_ in ordered(turns)]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert r["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def frame(spark, talks):
    rows = [(conv, n, role, text, "x") for conv, turns in talks.items() for n, role, text in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")


def test_repairs_are_the_cheapest(spark, talks):
    check(cv.report(frame(spark, talks)).collect(), talks)


def test_conversations_across_tasks(spark, talks):
    """With more tasks than conversations most of them span several."""
    few = {k: made_up(1000 + k, 7) for k in range(8)} | {None: made_up(5)}
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "25")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        check(cv.report(frame(spark, few)).collect(), few)
        left = cv.repair(frame(spark, few)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    for conv, turns in few.items():
        found = sorted((r["position"], f"{r['role']}:{r['text']}") for r in left if r["conv_id"] == conv)
        assert "\n".join(text for _, text in found) == searched(turns)[3]


def test_long_conversations_cut_into_blocks():
    """A block boundary anywhere gives the same edits."""
    draw = random.Random(3)
    kinds = [(draw.choice(["s", "u", "a", ""]), draw.choice(["", "", "truncated", "blank"])) for _ in range(cv.BLOCK)]
    whole = cv.cheapest_edits(kinds)
    cut = 17
    later = cv._through(tuple(kinds[cut:]), cv.CLOSING)
    cost, edits = cv.cheapest_edits(kinds[:cut], cv.START, tuple(w >> cv._BITS << cv._BITS for w in later))
    assert cost == whole[0] and whole[1].startswith(edits)


def test_an_empty_table(spark, talks):
    none = frame(spark, talks).filter("false")
    assert cv.report(none).collect() == [] and cv.repair(none).collect() == []
