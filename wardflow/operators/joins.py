"""The equi + interval ("events in window") join, and partitions for iterative fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def events_in_window(episodes: DataFrame, events: DataFrame, key: str, ts: str,
                     lo, hi) -> DataFrame:
    """Inner join of episodes to events on ``key`` with lo <= events.ts <= hi.

    ``lo`` and ``hi`` map an episode-column getter to a Column, e.g.
    ``lambda ep: ep("intime") - F.expr("INTERVAL 7 DAYS")``. The equality key
    always stays in the join (an equi-join with a residual range filter,
    never a nested loop). Spark broadcasts the episodes if their size in bytes
    allows it, and splits hot keys otherwise. Event columns keep their names; episode columns are available as ``ep.<name>``."""
    ep = episodes.alias("ep")
    ev = events.alias("ev")

    def epcol(c):
        return F.col(f"ep.{c}")

    cond = (epcol(key) == F.col(f"ev.{key}")) & F.col(f"ev.{ts}").between(lo(epcol), hi(epcol))
    return ep.join(ev, cond, "inner")


# Rows per partition for iterative jobs that pass over the same cached rows
# many times (boosting, imputation): enough to amortise a task, small enough
# to spread the data over the cluster.
ROWS_PER_PARTITION = 10_000


def right_sized(df: DataFrame, n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Coalesce ``df`` to about ``n_rows / rows_per_partition`` partitions when
    it has more (no shuffle); never increases the partition count."""
    import math

    want = max(1, math.ceil(n_rows / rows_per_partition))
    have = df.rdd.getNumPartitions()
    return df.coalesce(want) if want < have else df
