"""Logistic regression as an interpretable baseline for the tree models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Term(NamedTuple):
    """One coefficient of a linear model, on the scale ``(value - center) / spread``."""

    term: str
    center: float | None
    spread: float | None
    coefficient: float | None


def fit_standardised(
    df: DataFrame, features: Sequence[str], label_col: str, l2_penalty: float
) -> list[Term]:
    """Fit a ridge logistic regression on standardised features, with mean imputation for nulls.

    Minimises the mean log-loss plus ``l2_penalty`` times the sum of squared feature coefficients.
    The last term is the intercept. Unless both classes are present there is no finite optimum, and
    all coefficients are None.
    """
    means, stddevs, has_both_classes = df.agg(
        F.array(*(F.avg(name) for name in features)),
        F.array(*(F.stddev_pop(name) for name in features)),
        F.min(label_col) < F.max(label_col),
    ).first()
    coefficients = [None] * (len(features) + 1)
    if has_both_classes:
        standardised = (
            (
                F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
                if stddev
                else F.lit(0.0)
            )
            for name, mean, stddev in zip(features, means, stddevs, strict=True)
        )
        train_df = df.select(
            array_to_vector(F.array(*standardised)).alias("features"),
            F.col(label_col).alias("label"),
        )
        model = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-12, maxIter=500
        ).fit(train_df)
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    columns = [*features, "intercept"], [*means, None], [*stddevs, None], coefficients
    return [Term(*values) for values in zip(*columns, strict=True)]
