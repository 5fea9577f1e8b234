"""The class-weighted L2 logistic fit and its scores for categories with any number of levels.

Merchant texts are free, so the levels of a category can grow with the data.  Here they stay in
a distributed table from the first count to the last join.  The driver holds what belongs to the
numeric inputs and to categories with few levels, and sends every task the level tables that
are small enough for it; larger ones are joined to the rows.

Levels of one category exclude each other.  Without centring, the category's part of the
Newton system is therefore diagonal, and it is eliminated exactly: each level adds one
small term to the system of the remaining columns, and its own step follows from their
solution.  A level without fraud (or with nothing else) has its optimum far out, and Newton's
method would get there by one unit per pass; a logistic curve through the level's sums leads
there at once.  Centring only moves the intercept, which carries no penalty, so the optimum
is the one of the centred model.  Where several categories have many levels, they take turns,
each with the others held fixed, until none of them moves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import threshold_flag
from ledgerlens.operators.prep import complete_rows, impute_model_inputs, max_gap
from ledgerlens.operators.scoring import GAP, INTERCEPT, Term, linear_score
from ledgerlens.operators.skew import small_side
from ledgerlens.session import cut_lineage

FEW_LEVELS = 64  # categories up to here are solved for together with the numeric inputs
BROADCAST_LEVELS = 100_000  # three numbers each; larger tables are joined to the rows
MODEL_VERSION = "ledgerlens-logistic-1"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_table(rows: DataFrame, wanted: DataFrame | None = None, categorical: list[str] = C.CATEGORICAL_FEATURES) -> DataFrame:
    """Every level of the categories with its ``position`` (from 0, by category and then text),
    its share of ``rows`` as ``center`` and the deviation of its indicator as ``scale``.  With
    ``wanted``, the levels are those of that table."""

    def together(df: DataFrame) -> DataFrame:
        # Counting the combinations first leaves far fewer rows to take apart.
        return df.groupBy(*categorical).agg(F.count(F.lit(1)).alias("n"))

    def counted(combined: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("level")) for i, c in enumerate(categorical)])
        found = combined.select(F.explode(pairs).alias("p"), "n").select("p.*", "n").filter("level IS NOT NULL")
        return found.groupBy("place", "level").agg(F.sum("n").alias("n"))

    combined = cut_lineage(together(rows))
    n, levels = combined.agg(F.sum("n")).first()[0] or 0, counted(combined)
    if wanted is not None:
        levels = counted(together(wanted)).drop("n").join(levels, ["place", "level"], "left").fillna(0, ["n"])
    share = F.col("n") / F.lit(max(n, 1))
    in_order = levels.repartitionByRange("place", "level").sortWithinPartitions("place", "level")
    numbered = cut_lineage(in_order.select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "place", "level",
        share.alias("center"), F.sqrt(share * (1 - share)).alias("scale"),
    ))
    # One count per partition turns row numbers within partitions into positions.
    before, starts = 0, []
    for r in sorted(numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).collect()):
        starts.append((r["part"], before - r["first"]))
        before += r["n"]
    starts = numbered.sparkSession.createDataFrame(starts, "part int, shift long")
    names = F.array(*map(F.lit, categorical))
    return numbered.join(F.broadcast(starts), "part").select(
        (F.col("row") + F.col("shift")).alias("position"), names[F.col("place")].alias("term"), "level", "center", "scale"
    )


def _unscaled(scale: Column) -> Column:
    return F.when(scale == 0, F.lit(1.0)).otherwise(scale)


def _added_up(beta: np.ndarray, first: list[int], x: np.ndarray, y, w, places, offset, at: np.ndarray, levels: int):
    """Two kinds of sums over some rows.  The first are the loss, gradient and second derivatives of
    the few columns.  The others belong to a level: its derivatives, the parts of its weight expected
    to be fraud and not to be, and the derivatives it shares with the few columns.  ``x`` has one
    row per numeric input, and ``at`` places each row of the data among ``levels`` levels."""
    inputs = np.zeros((len(beta), len(y)))
    inputs[0] = 1
    inputs[1 : len(x) + 1] = x
    for start, place in zip(first, places):
        known = np.flatnonzero(place >= 0)
        inputs[start + place[known], known] = 1
    z = beta @ inputs + offset
    small = np.exp(-np.abs(z))
    p = np.where(z >= 0, 1, small) / (1 + small)
    # The loss of a row is log(1 + exp(z)) - y z.
    loss = w @ (np.log1p(small) + np.maximum(z, 0) - y * z)
    slope, bend = w * (p - y), w * p * (1 - p)
    shared = inputs * bend
    total = np.concatenate([[loss], inputs @ slope, (shared @ inputs.T).ravel()])
    return total, np.array([np.bincount(at, s, levels) for s in (slope, bend, w * p, w * (1 - p), *shared)])


def _totals(total: np.ndarray, few: int) -> pa.RecordBatch:
    """Sums that belong to no level, one number a row, under negative ids."""
    zero = np.zeros(len(total))
    return _sums(-1 - np.arange(len(total)), zero, zero, [total, *[zero] * (3 + few)])


def _by_level(beta: np.ndarray, k: int, first: list[int]):
    """A mapInArrow function adding up rows that carry the values of their levels."""
    few = len(beta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + few + few * few)
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            x = np.asarray(batch.column("x").flatten()).reshape(-1, k).T
            levels, at, where = np.unique(column("level"), return_index=True, return_inverse=True)
            places = [column(f"few{i}") for i in range(len(first))]
            more, sums = _added_up(beta, first, x, column("y"), column("w"), places, column("offset") + column("v"), where, len(levels))
            total += more
            known = levels >= 0
            yield _sums(levels[known], column("v")[at][known], column("penalty")[at][known], sums[:, known])
        yield _totals(total, few)

    return run


def _packed(k: int, codes: list[str]):
    """A mapInArrow function making one row of each batch: its numbers and its codes, column by
    column.  Every pass of the fit reads them, and blocks cost far less to read than single rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
                parts = np.array([column(c) for c in (*(f"x{i}" for i in range(k)), "y", "w")]), np.array([column(c) for c in codes], dtype=np.int32)
                yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in parts], ["numbers", "codes"])

    return run


def _by_block(beta: np.ndarray, k: int, first: list[int], values: list[np.ndarray], turn: int | None, start: int, penalty: np.ndarray):
    """A mapInArrow function adding up packed rows.  ``values`` has what each level of the wide
    categories adds to a score, with a last 0 for rows without a level."""
    few, levels = len(beta), len(penalty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums, seen = np.zeros(1 + few + few * few), np.zeros((4 + few, levels)), np.zeros(levels, dtype=bool)
        for batch in batches:
            for numbers, codes in zip(batch.column("numbers"), batch.column("codes")):
                *x, y, w = np.frombuffer(numbers.as_buffer()).reshape(k + 2, -1)
                codes = np.frombuffer(codes.as_buffer(), dtype=np.int32).reshape(-1, len(y))
                places, wide = codes[: len(first)], codes[len(first) :]
                offset = sum((v[at] for v, at in zip(values, wide)), np.zeros(len(y)))
                at = np.full(len(y), levels - 1) if turn is None else wide[turn] % levels
                more, own = _added_up(beta, first, np.array(x), y, w, places, offset, at, levels)
                total, sums = total + more, sums + own
                seen[at] = True
        seen[-1] = False
        own = np.flatnonzero(seen)
        if turn is not None:
            yield _sums(start + own, values[turn][own], penalty[own], sums[:, own])
        yield _totals(total, few)

    return run


def _sums(level: np.ndarray, v: np.ndarray, penalty: np.ndarray, sums: list[np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(level.astype(np.int64)), pa.array(v), pa.array(penalty), *map(pa.array, sums)]
    return pa.record_batch(arrays, ["level", "v", "penalty", *(f"s{i}" for i in range(len(sums)))])


def _eliminated(few: int):
    """A mapInArrow function adding up what the levels contribute to the few columns' system."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + few + few * few)
        for batch in batches:
            v, penalty, slope, bend, _, _, *shared = (np.asarray(c) for c in batch.columns[1:])
            slope, bend, u = slope + penalty * v, bend + penalty, np.array(shared).reshape(few, len(v))
            total += np.concatenate([[np.sum(penalty * v * v), np.sum(slope**2 / bend)], u @ (slope / bend), ((u / bend) @ u.T).ravel()])
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["i", "x"])

    return run


def _moved(step: np.ndarray):
    """A mapInArrow function giving each level its new ``v`` after the few columns' step.

    The fraud expected of a level is taken to follow the logistic curve that has its present
    slope and, in the direction of the move, its limit.  Close to the optimum this is Newton's step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, v, penalty, slope, bend, fraud, other, *shared = (np.asarray(c) for c in batch.columns)
            some = np.where(bend > 0, bend, 1)
            # What the few columns' step adds to the scores of the level's rows, on average.
            drift = -(step @ np.array(shared).reshape(len(step), len(v))) / some
            down = slope + bend * drift + penalty * v > 0
            share = np.clip(np.where(down, 1 - bend / np.maximum(fraud, some), bend / np.maximum(other, some)), 0, 1)
            low, high, d = np.full(len(v), -64.0), np.full(len(v), 64.0), np.zeros(len(v))
            for _ in range(100):
                grown = np.expm1(np.clip(d + drift, -300, 300))
                below = np.maximum(1 + share * grown, 1e-100)
                goal, change = slope + bend * grown / below + penalty * (v + d), bend * (grown + 1) / below**2 + penalty
                low, high = np.where(goal < 0, d, low), np.where(goal > 0, d, high)
                onward = d - goal / np.where(change > 0, change, 1)
                onward = np.where((onward >= low) & (onward <= high), onward, (low + high) / 2)
                moved, d = np.abs(onward - d), onward
                if np.all(moved <= 1e-15 * np.maximum(1, np.abs(d))):
                    break
            yield pa.record_batch([pa.array(level), pa.array(v + d), pa.array(penalty)], ["level", "v", "penalty"])

    return run


class _Fit:
    """The state of a fit: the few columns' coefficients here, the others' in tables."""

    def __init__(self, rows: DataFrame, levels: DataFrame, k: int, l2: float):
        counts = {r["term"]: (r["first"], r["n"]) for r in levels.groupBy("term").agg(
            F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
        by_size = sorted(counts, key=lambda c: -counts[c][1])
        # The largest category is always eliminated, whatever its size.
        self.wide = by_size[:1] + [c for c in by_size[1:] if counts[c][1] > FEW_LEVELS]
        self.dense = [c for c in by_size if c not in self.wide]
        self.sizes = {c: n for c, (_, n) in counts.items()}
        self.k, self.first, penalty = k, [], [0.0] + [l2] * k
        self.positions = []
        for c in self.dense:
            own = levels.filter(F.col("term") == c).orderBy("position").select("position", _unscaled(F.col("scale")).alias("s")).collect()
            self.first.append(len(penalty))
            penalty += [l2 * r["s"] ** 2 for r in own]
            self.positions += [r["position"] for r in own]
        self.penalty, self.beta = np.array(penalty), np.zeros(len(penalty))
        self.tables = {c: cut_lineage(levels.filter(F.col("term") == c).select(
            F.col("position").alias("level"), F.lit(0.0).alias("v"), (l2 * _unscaled(F.col("scale")) ** 2).alias("penalty")
        )) for c in self.wide}
        self.starts = {c: start for c, (start, _) in counts.items()}
        place = lambda c: F.coalesce(F.col(c) - self.starts[c], F.lit(-1))
        rows = rows.select("x", "y", "w", *[place(c).alias(f"few{i}") for i, c in enumerate(self.dense)], *self.wide)
        # Tables that every task can hold are looked up there, so the rows need not be joined in each pass.
        self.packed = all(self.sizes[c] <= BROADCAST_LEVELS for c in self.wide)
        if self.packed:
            codes = [*(f"few{i}" for i in range(len(self.dense))), *self.wide]
            numbers = [F.col("x")[i].alias(f"x{i}") for i in range(k)]
            rows = rows.select(*numbers, "y", "w", *codes[: len(self.dense)], *[place(c).alias(c) for c in self.wide]).mapInArrow(
                _packed(k, codes), "numbers binary, codes binary"
            )
        self.rows = cut_lineage(rows)

    def _values(self, c: str) -> tuple[np.ndarray, np.ndarray]:
        """What the levels of a category add to the score, and their penalties, by place, with a last 0."""
        values, penalty = np.zeros((2, self.sizes[c] + 1))
        level, v, own = (column.to_numpy() for column in self.tables[c].select("level", "v", "penalty").toArrow().columns)
        values[level - self.starts[c]], penalty[level - self.starts[c]] = v, own
        return values, penalty

    def _sums(self, turn: str | None) -> DataFrame:
        """One pass over the rows, by the levels of the category whose turn it is."""
        names = [f"s{i}" for i in range(4 + len(self.beta))]
        schema = "level long, v double, penalty double, " + ", ".join(f"{s} double" for s in names)
        if self.packed:
            values = {c: self._values(c) for c in self.wide}
            at, start, penalty = (self.wide.index(turn), self.starts[turn], values[turn][1]) if turn else (None, 0, np.zeros(1))
            parts = self.rows.mapInArrow(
                _by_block(self.beta, self.k, self.first, [v for v, _ in values.values()], at, start, penalty), schema
            )
        else:
            parts = self._joined(turn).mapInArrow(_by_level(self.beta, self.k, self.first), schema)
        return cut_lineage(parts.groupBy("level").agg(F.max("v").alias("v"), F.max("penalty").alias("penalty"), *[F.sum(s).alias(s) for s in names]))

    def _joined(self, turn: str) -> DataFrame:
        """The rows with what their levels add to the score, by joins with tables of any size."""
        rows, offset = self.rows, F.lit(0.0)
        for i, c in enumerate(self.wide):
            table = self.tables[c].select(F.col("level").alias(f"at{i}"), F.col("v").alias(f"v{i}"), F.col("penalty").alias(f"p{i}"))
            table = F.broadcast(table) if self.sizes[c] <= BROADCAST_LEVELS else table
            rows = rows.join(table, F.col(c) == F.col(f"at{i}"), "left")
            if c == turn:
                own = [F.coalesce(c, F.lit(-1)).alias("level"), F.coalesce(f"v{i}", F.lit(0.0)).alias("v"), F.coalesce(f"p{i}", F.lit(0.0)).alias("penalty")]
            else:
                offset = offset + F.coalesce(f"v{i}", F.lit(0.0))
        places = [f"few{i}" for i in range(len(self.dense))]
        return rows.select("x", "y", "w", *places, offset.alias("offset"), *own)

    def run(self, max_passes: int, tol: float) -> None:
        """Newton steps, halved while they lead uphill, until no category moves."""
        few, calm, turn, best, undo = len(self.beta), 0, 0, None, None
        for _ in range(max_passes):
            c = self.wide[turn % len(self.wide)] if self.wide else None
            sums = self._sums(c)
            total = np.zeros(1 + few + few * few)
            for r in sums.filter("level < 0").select("level", "s0").collect():
                total[-1 - r["level"]] = r["s0"]
            own = np.zeros(2 + few + few * few)
            for r in sums.filter("level >= 0").mapInArrow(_eliminated(few), "i long, x double").groupBy("i").agg(F.sum("x")).collect():
                own[r[0]] = r[1]
            # The levels of categories that wait add a constant to the goal.
            goal = total[0] + 0.5 * float(self.penalty @ self.beta**2) + 0.5 * own[0]
            if undo and goal > best + 1e-12 * abs(best):
                self.beta, self.tables[undo[0]] = (self.beta + undo[1]) / 2, self._halfway(undo[0], undo[2])
                continue
            slope = total[1 : few + 1] + self.penalty * self.beta
            bend = total[few + 1 :].reshape(few, few) + np.diag(self.penalty)
            step = np.linalg.solve(bend - own[2 + few :].reshape(few, few), slope - own[2 : 2 + few])
            gain = slope @ step + own[1] - own[2 : 2 + few] @ step
            undo, best = (c, self.beta, self.tables.get(c)), goal
            self.beta = self.beta - step
            if c:
                self.tables[c] = sums.filter("level >= 0").mapInArrow(_moved(step), "level long, v double, penalty double")
            if len(self.wide) > 1:
                turn, undo = turn + 1, None
            calm = calm + 1 if gain < tol else 0
            if calm >= max(1, len(self.wide)):
                return

    def _halfway(self, c: str | None, before: DataFrame | None) -> DataFrame | None:
        if c is None:
            return None
        old = before.select("level", F.col("v").alias("old"))
        return cut_lineage(self.tables[c].join(old, "level").select("level", ((F.col("v") + F.col("old")) / 2).alias("v"), "penalty"))

    def level_weights(self) -> DataFrame:
        """``position`` and ``v``, what a level adds to the score, of all levels that occur."""
        few = list(zip(self.positions, self.beta[1 + self.k :].tolist()))
        out = self.rows.sparkSession.createDataFrame(few, "position long, v double")
        for table in self.tables.values():
            out = out.unionByName(table.select(F.col("level").alias("position"), "v"))
        return out


def fit_term_table(
    features: DataFrame, *, label: str = C.LABEL, levels_from: DataFrame | None = None, gap_from: DataFrame | None = None,
    l2: float = 1.0, max_passes: int = 200, tol: float = 1e-13, version: str = MODEL_VERSION,
) -> DataFrame:
    """Fit the model on ``features``, a stored table, and return its term table.

    Levels and the fill value of the gap come from ``levels_from`` and ``gap_from`` if given.
    Positions, centres and scales are those of the model matrix: intercept, numeric inputs,
    then the levels of each category by text."""
    gap_value = max_gap(features if gap_from is None else gap_from)
    ready = lambda df: complete_rows(impute_model_inputs(df, gap_value))
    rows = ready(features)
    levels = cut_lineage(level_table(rows, None if levels_from is None else ready(levels_from)))
    numeric = C.NUMERIC_FEATURES
    value = lambda c: F.col(c).cast("double")
    stats = rows.agg(*[f(value(c)) for c in numeric for f in (F.avg, F.stddev_pop)]).first()
    center, scale = [s or 0.0 for s in stats[::2]], [s or 0.0 for s in stats[1::2]]
    counts = {r[0]: int(r[1]) for r in rows.groupBy(label).count().collect()}
    weight = F.lit(0.0)
    for cls, k in counts.items():
        weight = F.when(F.col(label) == F.lit(cls), F.lit(sum(counts.values()) / (2.0 * k))).otherwise(weight)
    coded = rows.select(
        F.array(*[(value(c) - F.lit(m)) / F.lit(s or 1.0) for c, m, s in zip(numeric, center, scale)]).alias("x"),
        value(label).alias("y"), weight.alias("w"), *[F.col(c).alias(f"text_{c}") for c in C.CATEGORICAL_FEATURES],
    )
    for c in C.CATEGORICAL_FEATURES:
        own = small_side(levels.filter(F.col("term") == c).select(F.col("level").alias(f"level_{c}"), F.col("position").alias(c)))
        coded = coded.join(own, F.col(f"text_{c}") == F.col(f"level_{c}"), "left").drop(f"text_{c}", f"level_{c}")
    fit = _Fit(coded, levels, len(numeric), l2)
    fit.run(max_passes, tol)
    ends = levels.join(fit.level_weights(), "position", "left").fillna(0.0, ["v"])
    ends = cut_lineage(ends)
    shift = ends.agg(F.coalesce(F.sum(F.col("v") * F.col("center")), F.lit(0.0))).first()[0]
    head = [(0, INTERCEPT, None, float(fit.beta[0]) + shift, 0.0, 1.0, None)]
    for i, c in enumerate(numeric):
        head.append((i + 1, c, None, float(fit.beta[i + 1]), center[i], scale[i], gap_value if c == GAP else None))
    schema = "position long, term string, level string, weight double, center double, scale double, fill_value double"
    return rows.sparkSession.createDataFrame(head, schema).unionByName(ends.select(
        (F.col("position") + len(head)).alias("position"), "term", "level", (F.col("v") * _unscaled(F.col("scale"))).alias("weight"),
        "center", "scale", F.lit(None).cast("double").alias("fill_value"),
    )).withColumn("model_version", F.lit(version))


def score_with_table(
    features: DataFrame, terms: DataFrame, threshold: float = C.MART_THRESHOLD, score_col: str = "lr_fraud_score",
    flag_col: str | None = "lr_flagged",
) -> DataFrame:
    """``features`` plus score and flag as ``score_rows`` gives them, with the levels joined
    to the rows from the (stored) term table instead of written into the expression."""
    head = [Term(*r) for r in terms.filter("level IS NULL").orderBy("position").select(
        "position", "term", "level", "weight", "center", "scale", "fill_value").collect()]
    worth = F.col("weight") / _unscaled(F.col("scale"))
    levels = terms.filter("level IS NOT NULL")
    shift = levels.agg(F.coalesce(F.sum(worth * F.col("center")), F.lit(0.0))).first()[0]
    rows, more = features, F.lit(-float(shift))
    for r in levels.select("term").distinct().orderBy("term").collect():
        of, name = levels.filter(F.col("term") == r["term"]), f"_{r['term']}"
        table = small_side(of.select(F.col("level").alias(f"{name}_level"), worth.alias(f"{name}_worth")))
        rows = rows.join(table, F.col(r["term"]) == F.col(f"{name}_level"), "left")
        more = more + F.coalesce(f"{name}_worth", F.lit(0.0))
    scored = rows.withColumn(score_col, linear_score(head, more))
    if flag_col:
        scored = scored.withColumn(flag_col, threshold_flag(score_col, threshold))
    return scored.select(*features.columns, *[c for c in (score_col, flag_col) if c])
