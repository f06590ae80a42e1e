"""Sums and means of doubles that do not depend on the order of the rows.

Adding doubles rounds after each step, so a sum can change in its last bits when rows
arrive in another order. Values are added up as decimals with twelve places instead;
only values too large for that (beyond 10^16) are still added as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column) -> Column:
    """Sum of the values that are not NULL; NULL if there are none."""
    decimal = value.try_cast("decimal(28,12)")
    small, large = F.sum(decimal).cast("double"), F.sum(F.when(decimal.isNull(), value))
    return F.when(large.isNull(), small).otherwise(large + F.coalesce(small, F.lit(0.0)))


def exact_mean(value: Column) -> Column:
    """Mean of the values that are not NULL; NULL if there are none."""
    return exact_sum(value) / F.nullif(F.count(value), F.lit(0))
