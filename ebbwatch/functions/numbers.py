"""Numeric expressions that safely handle missing values, empty groups and extreme log-odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so they do not propagate through averages."""
    return F.when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return F.call_function("div", numerator, denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability / (1 - probability))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))``, the log loss of a logit for label 0, without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
