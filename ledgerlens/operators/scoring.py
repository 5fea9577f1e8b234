"""Scoring with a logistic model stored as a term table.

A term table has one row per model term: ``intercept``; a numeric feature, whose
input is that column; or a categorical term with a ``level``, whose input is 1
when the column equals the level exactly and 0 otherwise (NULL or unseen values
give 0).  Every input is centred and scaled, ``(x - center) / scale`` with a
scale of 0 read as 1.  The table also carries the preparation state: the value
that replaces a missing ``minutes_since_last_txn``.

The table has a few dozen rows; it is read to the driver once and compiled into
ordinary column expressions, so scoring is a projection that stays in
whole-stage code generation.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config as C
from ledgerlens.functions import threshold_flag
from ledgerlens.operators.skew import small_side

# The design expansion runs inside Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "intercept"
GAP = "minutes_since_last_txn"
PRIOR_MEAN = "rolling_avg_amt_prior_5txns"
ZSCORE = "amt_zscore_vs_customer_baseline"


@dataclass(frozen=True)
class Term:
    position: int
    term: str
    level: str | None
    weight: float
    center: float
    scale: float
    fill_value: float | None


def read_terms(terms: DataFrame) -> list[Term]:
    """The terms of a term table in position order."""
    rows = terms.select("position", "term", "level", "weight", "center", "scale", "fill_value").collect()
    out = [
        Term(int(r["position"]), r["term"], r["level"], float(r["weight"]), float(r["center"]),
             float(r["scale"]), None if r["fill_value"] is None else float(r["fill_value"]))
        for r in rows
    ]
    return sorted(out, key=lambda t: t.position)


def gap_fill(terms: list[Term]) -> float | None:
    for t in terms:
        if t.term == GAP and t.fill_value is not None:
            return t.fill_value
    return None


def filled_inputs(gap_fill_value: float | None) -> dict[str, Column]:
    """The model's view of the history features: the gap filled with the stored
    value, the prior mean with the row's own amount, the z-score with 0."""
    gap = F.col(GAP).cast("double")
    if gap_fill_value is not None:
        gap = F.coalesce(gap, F.lit(float(gap_fill_value)))
    return {
        GAP: gap,
        PRIOR_MEAN: F.coalesce(F.col(PRIOR_MEAN), F.col(C.TXN_AMT)),
        ZSCORE: F.coalesce(F.col(ZSCORE), F.lit(0.0)),
    }


def term_input(t: Term, filled: dict[str, Column]) -> Column:
    if t.level is not None:
        return F.when(F.col(t.term) == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))
    return filled.get(t.term, F.col(t.term)).cast("double")


def term_element(t: Term, filled: dict[str, Column]) -> Column:
    scale = t.scale if t.scale != 0 else 1.0
    return (term_input(t, filled) - F.lit(t.center)) / F.lit(scale)


def feature_elements(terms: list[Term]) -> list[Column]:
    filled = filled_inputs(gap_fill(terms))
    return [term_element(t, filled) for t in terms if t.term != INTERCEPT]


def model_matrix(features: DataFrame, terms: list[Term], key: str = C.TXN_ID) -> DataFrame:
    """(key, features): the scaled input vector of each row, one element per
    non-intercept term in position order; NULL where an input is still NULL."""
    return features.select(key, F.array(*feature_elements(terms)).alias("features"))


def linear_score(terms: list[Term], more: Column | None = None) -> Column:
    """1 / (1 + exp(-z)), z being the intercept plus the weighted scaled inputs, and
    ``more`` if given; NULL when any numeric input is NULL.

    A categorical column contributes sum over its levels of w (1{x = level} -
    center) / scale, which is a constant plus one looked-up weight w / scale for
    the row's own level, so each categorical costs one map lookup."""
    filled = filled_inputs(gap_fill(terms))
    design = design_of(terms)
    const = sum(t.weight for t in terms if t.term == INTERCEPT)
    for levels in design.categorical.values():
        for _, t in levels:
            const -= t.weight * t.center / (t.scale if t.scale != 0 else 1.0)
    z = F.lit(float(const))
    for _, t in design.numeric:
        z = z + F.lit(t.weight) * term_element(t, filled)
    for column, levels in design.categorical.items():
        lookup = F.create_map(
            *[x for _, t in levels for x in (F.lit(t.level), F.lit(t.weight / (t.scale if t.scale != 0 else 1.0)))]
        )
        z = z + F.coalesce(F.element_at(lookup, F.col(column)), F.lit(0.0))
    if more is not None:
        z = z + more
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_rows(
    features: DataFrame,
    terms: list[Term],
    threshold: float = C.MART_THRESHOLD,
    score_col: str = "lr_fraud_score",
    flag_col: str = "lr_flagged",
) -> DataFrame:
    """``features`` plus the model score and its 0/1 flag at ``threshold`` (a score
    at least the threshold flags; a NULL score gives 0).  The history features are
    filled only inside the score; the columns themselves are kept as they were."""
    return features.withColumn(score_col, linear_score(terms)).withColumn(
        flag_col, threshold_flag(score_col, threshold)
    )


@dataclass(frozen=True)
class Design:
    """How the model's input vector is laid out: numeric terms and, per categorical
    column, its levels, each with its column index in the full vector."""

    numeric: list[tuple[int, Term]]
    categorical: dict[str, list[tuple[int, Term]]]
    width: int


def design_of(terms: list[Term]) -> Design:
    body = [t for t in terms if t.term != INTERCEPT]
    numeric, categorical = [], {}
    for j, t in enumerate(body):
        if t.level is None:
            numeric.append((j, t))
        else:
            categorical.setdefault(t.term, []).append((j, t))
    return Design(numeric, categorical, len(body))


def compact_inputs(design: Design, gap_fill_value: float | None) -> list[Column]:
    """Two columns describing each row's input vector compactly: ``_xnum``, the
    filled numeric inputs, and ``_xcat``, for each categorical column the index of
    the row's level among that column's levels (-1 for NULL or an unseen value).
    One map lookup per categorical column replaces one comparison per level."""
    filled = filled_inputs(gap_fill_value)
    xnum = F.array(*[term_input(t, filled) for _, t in design.numeric]) if design.numeric else F.array().cast("array<double>")
    cats = []
    for column, levels in design.categorical.items():
        lookup = F.create_map(*[x for i, (_, t) in enumerate(levels) for x in (F.lit(t.level), F.lit(i))])
        cats.append(F.coalesce(F.element_at(lookup, F.col(column)), F.lit(-1)).cast("int"))
    xcat = F.array(*cats) if cats else F.array().cast("array<int>")
    return [xnum.alias("_xnum"), xcat.alias("_xcat")]


def with_compact_inputs(features: DataFrame, design: Design, gap_fill_value: float | None) -> DataFrame:
    """``features`` plus the columns of ``compact_inputs``.  The levels are joined to the rows,
    so a row costs the same however many levels there are."""
    rows, cats = features, []
    for i, (column, levels) in enumerate(design.categorical.items()):
        table = features.sparkSession.createDataFrame(
            [(t.level, at) for at, (_, t) in enumerate(levels)], f"_level{i} string, _at{i} int"
        )
        rows = rows.join(small_side(table), F.col(column) == F.col(f"_level{i}"), "left")
        cats.append(F.coalesce(f"_at{i}", F.lit(-1)))
    xnum, _ = compact_inputs(Design(design.numeric, {}, design.width), gap_fill_value)
    xcat = F.array(*cats) if cats else F.array().cast("array<int>")
    return rows.select(*features.columns, xnum, xcat.alias("_xcat"))


def expand_design(design: Design, columns=None):
    """A NumPy function turning (xnum (n, k), xcat (n, m)) into the scaled (n, width)
    input matrix, element j being (x_j - center_j) / scale_j.  With ``columns``, an ascending
    array of column indices, it has only those."""
    import numpy as np

    width = design.width
    columns = np.arange(width) if columns is None else columns
    place = np.full(width, -1)
    place[columns] = np.arange(len(columns))
    num_cols = np.array([j for j, _ in design.numeric], dtype=np.int64)
    num_center = np.array([t.center for _, t in design.numeric], dtype=float)
    num_scale = np.array([t.scale if t.scale != 0 else 1.0 for _, t in design.numeric], dtype=float)
    cat_base = np.zeros(width)
    cat_cols, cat_inv = [], []
    for levels in design.categorical.values():
        cols = np.array([j for j, _ in levels], dtype=np.int64)
        scale = np.array([t.scale if t.scale != 0 else 1.0 for _, t in levels], dtype=float)
        cat_base[cols] = -np.array([t.center for _, t in levels]) / scale
        cat_cols.append(place[cols])
        cat_inv.append(1.0 / scale)
    wanted = place[num_cols] >= 0
    num_cols, cat_base = place[num_cols[wanted]], cat_base[columns]

    def expand(xnum, xcat):
        n = xnum.shape[0]
        out = np.tile(cat_base, (n, 1))
        if num_cols.size:
            out[:, num_cols] = ((xnum - num_center) / num_scale)[:, wanted]
        rows = np.arange(n)
        for c, (cols, inv) in enumerate(zip(cat_cols, cat_inv)):
            idx = xcat[:, c]
            hit = (idx >= 0) & (cols[idx] >= 0)
            out[rows[hit], cols[idx[hit]]] += inv[idx[hit]]
        return out

    return expand


def arrow_matrix(batch, column: str, width: int):
    """A list<number> Arrow column of fixed length ``width`` as an (n, width) array."""
    import pyarrow as pa

    col = batch.column(column)
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    offset = col.offsets[0].as_py() if n else 0
    return col.values.to_numpy(zero_copy_only=False)[offset : offset + n * width].reshape(n, width)
