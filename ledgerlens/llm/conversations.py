"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to
the wrong speaker.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all.  The cheapest edits that lead there are found as a
shortest path: its nodes are the states between two turns, and its edges keep (K), give to
the other speaker (R) or delete (D) a turn, with turns inserted (I) before it.

Every edge has one whole number as its weight.  The high digits are the cost.  The low ones
spell the edits from the left, in a fixed number of octal digits and with zeros behind the
last, so that of equally cheap paths the one whose letters come first in the alphabet is the
smaller number, and taking the minimum settles everything.

The turns are sorted over all tasks, so a conversation may span any number of them.  Blocks
of turns hand on only costs: two ways through a block always differ in a letter before one
of them ends, so what follows never decides between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import BLANKS, for_join
from ledgerlens.session import cut_lineage

EDITS = "DIKR"  # in the order of the alphabet
DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1  # costs; a kept turn is free

START, SYSTEM, USER, ASSISTANT = range(4)  # whose turn came last
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_SOUND = ("su", "ua", "au")
_FAULTS = ("", "truncated", "blank", "duplicate")

BLOCK = 64  # turns whose edits share one number
_BITS = 3 * (3 * BLOCK + 2)  # up to two insertions before each turn and two at the end
_SPELLING = (1 << _BITS) - 1
_NEVER = 1 << 40  # a cost beyond all others


def _weight(cost: int, edits: str) -> int:
    spelling = int("".join(str(1 + EDITS.index(e)) for e in edits) or "0", 8)
    return cost << _BITS | spelling << _BITS - 3 * len(edits)


def _spelt(weight: int) -> str:
    digits = f"{weight & _SPELLING:0{_BITS // 3}o}".rstrip("0")
    return digits.translate(str.maketrans("1234", EDITS))


def _next_role(state: int) -> str:
    return "assistant" if state == USER else "user"


#: What it takes to end a conversation soundly, by state.
CLOSING = tuple(_weight(INSERT * n, "I" * n) for n in (0, 2, 1, 0))


@lru_cache(maxsize=None)
def _edges(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """The ways past one turn: state before, state behind, weight and bits of spelling."""
    edges = []
    for before in range(4):
        state = before
        for added in range(3):
            ways = [(state, DELETE, "D")]
            if fault in ("", "truncated"):
                extra = CUT_SHORT if fault else 0
                ways.append((_FOLLOWS[state, _next_role(state)[0]], REROLE + extra, "R"))
                if (state, initial) in _FOLLOWS:
                    ways.append((_FOLLOWS[state, initial], extra, "K"))
            for behind, cost, edit in ways:
                edges.append((before, behind, _weight(INSERT * added + cost, "I" * added + edit), 3 * added + 3))
            state = _FOLLOWS[state, _next_role(state)[0]]
    return edges


@lru_cache(maxsize=1 << 15)
def _through(kinds: tuple[tuple[str, str], ...], after: tuple[int, ...]) -> tuple[int, ...]:
    """The least weight from each state before a block of turns to the end, given the
    weights ``after`` it."""
    for initial, fault in reversed(kinds):
        least = [_NEVER << _BITS + 1] * 4
        for before, behind, weight, bits in _edges(initial, fault):
            rest = after[behind]
            spelling = rest & _SPELLING
            least[before] = min(least[before], rest - spelling + (spelling >> bits) + weight)
        after = tuple(least)
    return after


def _walk(state: int, kinds: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, int, int, int]]:
    """What each edit does: its letter, the turn it stands at, the state behind it and its cost."""
    at = -1
    for edit in edits:
        at += edit != "I"
        initial, fault = ("", "") if edit == "I" else kinds[at]
        if edit != "D":
            state = _FOLLOWS[state, initial if edit == "K" else _next_role(state)[0]]
        cut_short = CUT_SHORT if fault == "truncated" and edit != "D" else 0
        yield edit, at, state, {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + cut_short


def cheapest_edits(kinds: list[tuple[str, str]], state: int = START, after: tuple[int, ...] = CLOSING) -> tuple[int, str]:
    """Cost and letters of the best edits of turns, each given by the initial of its role and
    its fault.  The cost includes what ``after`` holds."""
    blocks = [tuple(kinds[i : i + BLOCK]) for i in range(0, len(kinds), BLOCK)]
    weights = []
    for block in reversed(blocks):
        after = _through(block, after)
        weights.append(after)
        after = tuple(w >> _BITS << _BITS for w in after)
    cost, edits = after[state] >> _BITS, []
    for block, weight in zip(blocks, reversed(weights)):
        edits.append(_spelt(weight[state]))
        for *_, state, _ in _walk(state, block, edits[-1]):
            pass
    return cost, "".join(edits)


class _Link(NamedTuple):
    """What a task must know of the parts of a conversation that other tasks hold."""

    state: int = START
    turn: int | None = None  # number and initial of the turn before; no initial if there is none
    initial: str | None = None
    after: tuple[int, ...] = CLOSING
    alone: bool = True


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns in order over the tasks, with their first fault, stored."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    rows = turns.select(
        F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        value(role_col).alias("role"), value(text_col).alias("text"),
    ).withColumn("key", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    said_again = (
        rows.groupBy("conv", "key")
        .agg(F.min(number).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.col("conv").alias("of"), F.col("key").alias("again"), "first")
    )
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("key") == F.col("again"))
    fault = (
        F.when(trimmed == "", F.lit("blank"))
        .when(number > F.col("first"), F.lit("duplicate"))
        .when(~F.substring(trimmed, -1, 1).isin(*".!?"), F.lit("truncated"))
        .otherwise(F.lit(""))
    )
    marked = rows.join(for_join(said_again), same, "left").select("conv", "turn", "role", "text", "key", fault.alias("fault"))
    # A short start of the text is enough to spread turns with the same number over tasks.
    spread = marked.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 24))
    ordered = spread.sortWithinPartitions("conv", "turn", "role", "text")
    return cut_lineage(ordered.select(F.spark_partition_id().alias("part"), "conv", "turn", "role", "fault", "key", "text"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, list[tuple]]]:
    """The conversations of a task: part, id and the turns as (number, role, fault, text)."""

    def rows() -> Iterator[tuple]:
        before = None
        for batch in batches:
            for part, conv, turn, role, fault, key, *text in zip(*(c.to_pylist() for c in batch.columns)):
                # Equal turns with the same number lie side by side.
                if before == (conv, turn, key) and fault != "blank":
                    fault = "duplicate"
                before = (conv, turn, key)
                yield part, conv, turn, role, fault, *text

    for (part, conv), piece in groupby(rows(), key=itemgetter(0, 1)):
        yield part, conv, [row[2:] for row in piece]


def _kinds(piece: list[tuple]) -> list[tuple[str, str]]:
    # All roles but the three known ones are alike.
    return [(role[:1] if role[:1] in ("s", "u", "a") else "", fault) for _, role, fault, *_ in piece]


def _links(ordered: DataFrame) -> dict[tuple[int, str | None], _Link]:
    """The links of the conversations that span tasks, by part and id.

    Each task reports on its first and its last conversation only, so what the driver
    gathers grows with the number of tasks alone."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for found in _pieces(batches):
            kept = [*kept[:1], found]
        rows = []
        for part, conv, piece in kept:
            kinds = _kinds(piece)
            costs, ranks = [], []  # from each state to each state; the rank settles equal costs
            for state in range(4):
                only = [tuple((_NEVER * (x != goal)) << _BITS for x in range(4)) for goal in range(4)]
                ways = [cheapest_edits(kinds, state, after) for after in only]
                costs += [cost for cost, _ in ways]
                ranks += [sorted(edits for _, edits in ways).index(edits) for _, edits in ways]
            rows.append({"part": part, "conv": conv, "turn": piece[-1][0], "initial": piece[-1][1][:1],
                         "costs": costs, "ranks": ranks})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("part", pa.int32()), ("conv", pa.string()), ("turn", pa.int64()), ("initial", pa.string()),
                ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())),
            ]))

    found = ordered.drop("text").mapInArrow(
        ends, "part int, conv string, turn long, initial string, costs array<long>, ranks array<long>"
    ).collect()
    links = {}
    for conv, chain in groupby(sorted(found, key=itemgetter("part")), key=itemgetter("conv")):
        chain = list(chain)
        afters = [CLOSING]
        for piece in reversed(chain[1:]):
            rest = [w >> _BITS for w in afters[-1]]
            afters.append(tuple(min(piece["costs"][4 * s + x] + rest[x] for x in range(4)) << _BITS for s in range(4)))
        link = _Link(alone=len(chain) == 1)
        for piece, after in zip(chain, reversed(afters)):
            links[piece["part"], conv] = link._replace(after=after)
            ways = range(4 * link.state, 4 * link.state + 4)
            best = min(ways, key=lambda w: (piece["costs"][w] + (after[w % 4] >> _BITS), piece["ranks"][w]))
            link = link._replace(state=best % 4, turn=piece["turn"], initial=piece["initial"])
    return links


def _left(piece: list[tuple], kinds: list[tuple[str, str]], state: int, edits: str) -> list[tuple[str, str]]:
    """Role and text of every turn that the edits leave."""
    left = []
    for edit, at, state, _ in _walk(state, kinds, edits):
        if edit != "D":
            role = piece[at][1] if edit == "K" else "user" if state == USER else "assistant"
            left.append((role, "" if edit == "I" else piece[at][3]))
    return left


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 2000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def repair(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The turns of every conversation after the cheapest repair: ``conv_id``, ``position``,
    ``role`` and ``text``.  Positions rise within a conversation but may leave gaps.

    Turns are taken by number, NULL first, and then by role and text.  A NULL role or text
    counts as one blank.  Turns with a NULL id form one conversation.  A conversation in which
    nothing is worth keeping has no rows, and an empty table gives an empty one."""
    ordered = _ordered(turns, conv_col, turn_col, role_col, text_col)
    links = _links(ordered)
    schema = pa.schema([("conv", pa.string()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, conv, piece in _pieces(batches):
            link, kinds = links.get((part, conv), _Link()), _kinds(piece)
            _, edits = cheapest_edits(kinds, link.state, link.after)
            for k, (role, text) in enumerate(_left(piece, kinds, link.state, edits)):
                yield {"conv": conv, "position": (part << 40) + k, "role": role, "text": text}

    repaired = ordered.mapInArrow(
        lambda batches: _batches(rows(batches), schema), "conv string, position long, role string, text string"
    )
    return repaired.select(F.col("conv").cast(turns.schema[conv_col].dataType).alias("conv_id"), "position", "role", "text")


_COUNTS = ("numbers", "blank", "duplicate", "truncated", "illegal", "cost")
_ACCOUNT = pa.schema([
    ("conv", pa.string()), ("part", pa.int32()), ("low", pa.int64()), ("high", pa.int64()),
    *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("turns", pa.string()), ("digest", pa.string()),
])
_ACCOUNT_SQL = (
    f"conv string, part int, low long, high long, {', '.join(f'{c} long' for c in _COUNTS)}, "
    "audit string, turns string, digest string"
)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One account of each conversation from those of its parts, in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, parts in groupby(rows, key=itemgetter("conv")):
        whole, audit, digest, empty = None, [], hashlib.sha256(), True
        for row in parts:
            audit.append(row["audit"])
            if row["turns"]:
                digest.update(("" if empty else "\n").encode() + row["turns"].encode())
                empty = False
            if whole is None:
                whole = row
                continue
            for c in _COUNTS:
                whole[c] += row[c]
            for c, pick in (("low", min), ("high", max)):
                whole[c] = pick((n for n in (whole[c], row[c]) if n is not None), default=None)
        yield whole | {"audit": "".join(audit), "turns": None, "digest": whole["digest"] or digest.hexdigest()}


def report(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """What was wrong with every conversation and how it was repaired.

    Columns: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles do not
    follow each other), ``cost`` and ``audit`` (the edits' letters), and ``repaired_sha256``
    of the turns that ``repair`` gives, as lines ``role:text``.  Odd input is read as there.
    """
    ordered = _ordered(turns, conv_col, turn_col, role_col, text_col)
    links = _links(ordered)

    def accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, conv, piece in _pieces(batches):
            link, kinds = links.get((part, conv), _Link()), _kinds(piece)
            _, edits = cheapest_edits(kinds, link.state, link.after)
            numbers = [link.turn, *(row[0] for row in piece)]
            initials = [*([] if link.initial is None else [link.initial]), *(row[1][:1] for row in piece)]
            faults = [fault for _, fault in kinds]
            known = [n for n in numbers[1:] if n is not None]
            text = "\n".join(f"{role}:{text}" for role, text in _left(piece, kinds, link.state, edits))
            yield {
                "conv": conv, "part": part, "low": min(known, default=None), "high": max(known, default=None),
                "numbers": sum(b is not None and a != b for a, b in zip(numbers, numbers[1:])),
                "blank": faults.count("blank"), "duplicate": faults.count("duplicate"),
                "truncated": faults.count("truncated"),
                "illegal": sum(a + b not in _SOUND for a, b in zip(initials, initials[1:])),
                "cost": sum(cost for *_, cost in _walk(link.state, kinds, edits)), "audit": edits,
                # Only a conversation that spans tasks has to be hashed from its parts.
                "turns": None if link.alone else text,
                "digest": hashlib.sha256(text.encode()).hexdigest() if link.alone else None,
            }

    parts = ordered.mapInArrow(lambda batches: _batches(accounts(batches), _ACCOUNT), _ACCOUNT_SQL)
    together = parts.repartition("conv").sortWithinPartitions("conv", "part")
    whole = together.mapInArrow(lambda batches: _batches(_joined(batches), _ACCOUNT), _ACCOUNT_SQL)
    return whole.select(
        F.col("conv").cast(turns.schema[conv_col].dataType).alias("conv_id"),
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.col("digest").alias("repaired_sha256"),
    )
