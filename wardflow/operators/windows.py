"""Window operators: trailing time-range minimum and first-row-per-group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_min(df: DataFrame, partition: str, ts: str, value: str, span: str,
                 out: str = "trailing_min") -> DataFrame:
    """Minimum of ``value`` over rows of the same partition whose ``ts`` lies in
    [ts - span, ts], the row itself and equal timestamps included (a RANGE
    frame, not ROWS). ``span`` is a SQL interval literal."""
    frame = (f"min({value}) OVER (PARTITION BY {partition} ORDER BY {ts} "
             f"RANGE BETWEEN {span} PRECEDING AND CURRENT ROW)")
    return df.withColumn(out, F.expr(frame))


def first_per_group(df: DataFrame, group: list, order: list, keep: list) -> DataFrame:
    """One row per group: the row smallest in ``order`` (NULLs last).

    Written as a min over a struct, so it runs as a hash aggregate with
    map-side partial aggregation; a group holding a large share of the rows
    does not end up sorted in one task as with ROW_NUMBER."""
    keys = [F.col(c).isNull().alias(f"_null_{i}") for i, c in enumerate(order)]
    fields = keys + [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + \
        [F.col(c).alias(c) for c in keep if c not in group]
    best = df.groupBy(*group).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{c}").alias(c) for c in keep if c not in group])


def bucketed_order(df: DataFrame, partition: list, order: list, bucket, sums=(),
                   descending: bool = False) -> DataFrame:
    """Position and running sums in ``order`` within each ``partition`` group,
    without sorting a whole group in one task.

    ``bucket`` is a Column that never decreases along ``order`` (never
    increases when ``descending``). Per (group, bucket) row counts and totals
    form a small table whose cumulative sums give every bucket's offset; the
    final values are the offset plus a window inside the bucket. Adds
    ``_pos`` (0-based position) and ``_cum_<c>`` (sum of ``c`` up to and
    including the row) for each column in ``sums``."""
    from pyspark.sql import Window

    b = df.withColumn("_bk", bucket)
    bk_order = F.col("_bk").desc() if descending else F.col("_bk")
    totals = b.groupBy(*partition, "_bk").agg(F.count(F.lit(1)).alias("_n"),
                                              *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*partition).orderBy(bk_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_bk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                              for c in sums])
    ords = [F.col(c).desc() if descending else F.col(c) for c in order]
    inner = Window.partitionBy(*partition, "_bk").orderBy(*ords)
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(offsets, [*partition, "_bk"]).withColumn(
        "_pos", F.col("_off_n") + F.row_number().over(inner) - 1)
    for c in sums:
        out = out.withColumn(f"_cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(upto))
    return out.drop("_bk", "_off_n", *[f"_off_{c}" for c in sums])
