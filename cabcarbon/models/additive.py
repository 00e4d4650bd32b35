"""Robust additive regression: model a target as an intercept plus one fitted curve per feature.

Each task accumulates its rows into the normal equations, whose size depends only on the terms. A
fit therefore takes two passes over the data where gradient methods or boosted trees take dozens,
and multiple models share those passes. A fitted model is a plain column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.numeric import clamp
from cabcarbon.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A row with this first-pass residual gets half weight in the second pass.
OUTLIER_RESIDUAL = 0.3
# Penalties on coefficient size and on curvature, in units of training rows.
RIDGE_PENALTY = 0.01
SMOOTHING_PENALTY = 5.0
# Minimum share of rows that a knot and both its neighbors need for the slope to change there.
# Otherwise the curve would overfit bad records in ranges that contain no other data.
MIN_KNOT_SHARE = 0.005

_PARTIAL_MOMENT_SCHEMA = "model int, cell int, part double"


@dataclass(frozen=True)
class Term:
    """A feature's effect, with a coefficient at each evenly spaced knot from ``low`` to ``high``.

    The effect is linear between knots and constant beyond them. In a ``smooth`` term, sparse knots
    are smoothed towards their neighbors; otherwise the knots are independent categories.
    """

    value: Column
    low: float
    high: float
    knots: int
    smooth: bool = True

    @classmethod
    def categories(cls, category_index: Column, num_categories: int) -> "Term":
        """Create a categorical term with one effect per index from 0 to ``num_categories - 1``."""
        num_knots = max(num_categories, 2)
        return cls(
            category_index.cast("int"), 0, num_knots - 1, num_knots, smooth=False
        )

    @property
    def position(self) -> Column:
        """The value's fractional knot index, from 0 to ``knots - 1``."""
        knot_spacing = (self.high - self.low) / (self.knots - 1)
        return (clamp(self.value, self.low, self.high) - self.low) / knot_spacing

    def effect(self, coefficients: np.ndarray) -> Column:
        """Return the term's contribution to a prediction, given its fitted knot coefficients.

        The expression is kept short, since the JVM does not JIT-compile generated code beyond 8 KB.
        """
        if not self.smooth:
            return F.get(_array_literal(coefficients), self.value)
        slopes = np.diff(coefficients, append=coefficients[-1])
        intercepts = coefficients - slopes * np.arange(self.knots)
        position = self.position
        knot = position.cast("int")
        return (
            F.get(_array_literal(intercepts), knot)
            + F.get(_array_literal(slopes), knot) * position
        )


@dataclass(frozen=True)
class Formula:
    """A model's target and terms. Rows with a null in any of them are excluded from the fit."""

    target: Column
    terms: Sequence[Term]

    def prediction(self, coefficients: np.ndarray | None) -> Column:
        """Build the prediction column. It is null for null features or an empty training set."""
        if coefficients is None:
            return F.lit(None).cast("double")
        estimate = F.lit(float(coefficients[0]))
        offset = 1
        for term in self.terms:
            estimate += term.effect(coefficients[offset : offset + term.knots])
            offset += term.knots
        return estimate


def fit(df: DataFrame, formulas: Sequence[Formula]) -> list[Column]:
    """Fit all formulas in two passes over ``df`` and return a prediction column for each."""
    predictions = _fit_least_squares(df, formulas, [F.lit(1.0)] * len(formulas))
    weights = [
        1 / (1 + ((formula.target - predicted) / OUTLIER_RESIDUAL) ** 2)
        for formula, predicted in zip(formulas, predictions)
    ]
    return _fit_least_squares(df, formulas, weights)


def _array_literal(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value:.17e}' for value in values)})")


def _fit_least_squares(
    df: DataFrame, formulas: Sequence[Formula], weights: Sequence[Column]
) -> list[Column]:
    knots_per_model = [[term.knots for term in formula.terms] for formula in formulas]
    inputs = [
        F.array(weight, formula.target, *[term.position for term in formula.terms])
        for formula, weight in zip(formulas, weights)
    ]
    cell_totals = (
        df.select(
            *[values.alias(f"model_{index}") for index, values in enumerate(inputs)]
        )
        .mapInArrow(
            lambda batches: _sum_moments(batches, knots_per_model),
            _PARTIAL_MOMENT_SCHEMA,
        )
        .groupBy("model", "cell")
        .sum("part")
        .collect()
    )
    moments = [np.zeros((sum(knot_counts) + 2,) * 2) for knot_counts in knots_per_model]
    for model_idx, cell, total in cell_totals:
        moments[model_idx].flat[cell] = total
    return [
        formula.prediction(_solve_normal_equations(moment, formula.terms))
        for formula, moment in zip(formulas, moments)
    ]


def _sum_moments(
    batches: Iterator[pa.RecordBatch], knots_per_model: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Compute each model's weighted Gram matrix for one partition, with the target column last."""
    moments = [np.zeros((sum(knot_counts) + 2,) * 2) for knot_counts in knots_per_model]
    for batch in batches:
        for moment, knot_counts, col in zip(moments, knots_per_model, batch.columns):
            values = (
                col.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(knot_counts) + 2)
            )
            values = values[np.isfinite(values).all(axis=1)]
            design = _design_matrix(
                values[:, 2:], knot_counts, values[:, 1], np.sqrt(values[:, 0])
            )
            moment += design.T @ design
    for model_idx, moment in enumerate(moments):
        cells = np.flatnonzero(moment).astype("int32")
        yield pa.record_batch(
            {
                "model": np.full_like(cells, model_idx),
                "cell": cells,
                "part": moment.flat[cells],
            }
        )


def _design_matrix(
    positions: np.ndarray,
    knot_counts: Sequence[int],
    target: np.ndarray,
    sqrt_weights: np.ndarray,
) -> np.ndarray:
    design = np.zeros((len(target), sum(knot_counts) + 2))
    design[:, 0], design[:, -1] = sqrt_weights, target * sqrt_weights
    row_indices, offset = np.arange(len(target)), 1
    for position, num_knots in zip(positions.T, knot_counts):
        knot = np.minimum(position.astype(int), num_knots - 2)
        design[row_indices, offset + knot] = (knot + 1 - position) * sqrt_weights
        design[row_indices, offset + knot + 1] = (position - knot) * sqrt_weights
        offset += num_knots
    return design


def _solve_normal_equations(
    moment: np.ndarray, terms: Sequence[Term]
) -> np.ndarray | None:
    weight_sum = moment[0, 0]
    if weight_sum == 0:
        return None
    lhs, offset = moment[:-1, :-1].copy(), 1
    for term in terms:
        block = slice(offset, offset + term.knots)
        lhs[block, block] += RIDGE_PENALTY * np.eye(term.knots)
        if term.smooth:
            diff2 = np.diff(np.eye(term.knots), n=2, axis=0)
            is_sparse = (
                np.abs(diff2) @ (moment[0, block] < MIN_KNOT_SHARE * weight_sum) > 0
            )
            lhs[block, block] += (
                diff2.T
                * (SMOOTHING_PENALTY * np.where(is_sparse, weight_sum, 1))
                @ diff2
            )
        offset += term.knots
    return np.linalg.solve(lhs, moment[:-1, -1])
