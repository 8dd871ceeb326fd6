"""Numeric expressions with consistent handling of nulls, NaN and zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clipping bound that keeps log loss finite when the true class has a predicted probability of 0.
MIN_PROBABILITY = 1e-16


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Return a double column with NaN replaced by null."""
    return F.nanvl(value, F.lit(None))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is null, zero or negative.

    A null numerator with a positive denominator returns null, because the value is unknown rather than zero.
    """
    denominator = _to_column(denominator)
    return F.when(denominator > 0, _to_column(numerator) / denominator).otherwise(0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def cross_entropy(label: Column | str, probability: Column | str) -> Column:
    """Compute per-row log loss for a 0/1 label, using the natural logarithm."""
    probability = _to_column(probability)
    true_class_prob = F.when(_to_column(label) == 1, probability).otherwise(
        1 - probability
    )
    return -F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))
