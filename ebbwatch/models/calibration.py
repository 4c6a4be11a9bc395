"""Platt scaling: a linear correction of log-odds that calibrates scores to observed churn rates."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import logit, sigmoid, softplus

PROBABILITY_CLIP = (0.0001, 0.9999)
TOLERANCE = 1e-9
MAX_ITERATIONS = 200


class Calibration(NamedTuple):
    """Platt scaling parameters, with the mean log-loss before and after calibration."""

    score_count: int
    slope: float | None
    intercept: float | None
    loss_before: float
    loss_after: float | None


def fit_calibration(counts_df: DataFrame) -> Calibration | None:
    """Fit Platt scaling to the ``positives`` and ``negatives`` counts at each ``probability``.

    Returns None if there are no scores. If the two classes' scores do not overlap, there is no
    unique finite optimum, so only ``score_count`` and ``loss_before`` are populated.
    """
    lower_bound, upper_bound = (F.lit(bound) for bound in PROBABILITY_CLIP)
    counts_df = counts_df.withColumn(
        "x", logit(F.least(F.greatest("probability", lower_bound), upper_bound))
    )
    x = F.col("x")
    positives = F.col("positives")
    negatives = F.col("negatives")
    positive_x = F.when(positives > 0, x)
    negative_x = F.when(negatives > 0, x)
    count, loss_before, classes_overlap = counts_df.agg(
        F.sum(positives + negatives),
        _total_loss(x),
        (F.min(positive_x) < F.max(negative_x))
        & (F.min(negative_x) < F.max(positive_x)),
    ).first()
    if not count:
        return None
    if not classes_overlap:
        return Calibration(count, None, None, loss_before / count, None)
    slope, intercept, loss_after = _minimise_loss(counts_df)
    return Calibration(
        count,
        slope,
        intercept,
        loss_before / count,
        min(loss_after, loss_before) / count,
    )


def _minimise_loss(counts_df: DataFrame) -> tuple[float, float, float]:
    """Return the optimal slope, intercept and total loss, using Newton's method with step halving.

    When positives are rare, MLlib's L-BFGS stops far from the minimum and its IRLS diverges.
    """
    params = np.zeros(2)
    step = np.zeros(2)
    loss = np.inf
    for _ in range(MAX_ITERATIONS):
        trial = _compute_loss_and_derivatives(counts_df, *(params + step).tolist())
        if trial.loss <= loss * (1 + TOLERANCE):
            params, loss = params + step, trial.loss
            step = -np.linalg.lstsq(trial.curvature, trial.gradient)[0]
        else:
            step /= 2
        if np.allclose(params + step, params, rtol=TOLERANCE, atol=TOLERANCE):
            return *params.tolist(), loss
    raise ArithmeticError(f"the calibration did not settle in {MAX_ITERATIONS} passes")


def _compute_loss_and_derivatives(
    counts_df: DataFrame, slope: float, intercept: float
) -> Row:
    """Compute the total loss, gradient and Hessian at the given parameters in one aggregation."""
    x = F.col("x")
    positives = F.col("positives")
    negatives = F.col("negatives")
    margin = slope * x + intercept
    p_pos, p_neg = sigmoid(margin), sigmoid(-margin)
    error = negatives * p_pos - positives * p_neg
    weight = (positives + negatives) * p_pos * p_neg
    inputs = (x, 1)
    hessian_rows = (
        F.array(*(F.sum(weight * row * col) for col in inputs)) for row in inputs
    )
    return counts_df.agg(
        _total_loss(margin).alias("loss"),
        F.array(*(F.sum(error * value) for value in inputs)).alias("gradient"),
        F.array(*hessian_rows).alias("curvature"),
    ).first()


def _total_loss(margin: Column) -> Column:
    return F.sum(
        F.col("positives") * softplus(-margin) + F.col("negatives") * softplus(margin)
    )
