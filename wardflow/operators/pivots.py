"""Conditional aggregation: long (item, value) rows to one wide row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import exact_mean, exact_sum

_AGGS = {"avg": exact_mean, "max": F.max, "min": F.min, "sum": exact_sum}


def pivot_items(df: DataFrame, key: str, item: str, value: str, spec) -> DataFrame:
    """``spec`` is a sequence of (output name, aggregate, item ids). One hash
    aggregate computes all outputs in a single pass; several items may pool
    into one output."""
    exprs = [
        _AGGS[agg](F.when(F.col(item).isin(list(items)), F.col(value))).alias(name)
        for name, agg, items in spec
    ]
    return df.groupBy(key).agg(*exprs)
