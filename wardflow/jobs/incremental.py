"""Load raw tables in batches, as they would arrive, into stored study tables.

The rows of each table are dealt to the batches by a hash; laboratory results that were
recorded more than a day after they were drawn come last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.incremental import COHORT_TABLES, FEATURE_TABLES, IncrementalStudy
from wardflow.session import work_dir
from wardflow.sources.tables import read_table

N_BATCHES = 3


def arrival_batches(spark: SparkSession, root: str, names: Sequence[str], n: int = N_BATCHES) -> list[dict[str, DataFrame]]:
    """``n`` batches of rows by table name that together hold every row once."""
    batches: list[dict[str, DataFrame]] = [{} for _ in range(n)]
    for name in names:
        rows = read_table(spark, root, name)
        batch = F.pmod(F.xxhash64(*rows.columns), F.lit(n))
        if name == "labevents":
            late = F.coalesce(F.col("storetime") > F.col("charttime") + F.expr("INTERVAL 1 DAY"), F.lit(True))
            batch = F.when(late, n - 1).otherwise(batch)
        for i in range(n):
            batches[i][name] = rows.filter(batch == i)
    return batches


def upsert_labelled_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The stored labelled cohort after all batches were merged into it."""
    store = IncrementalStudy(spark, work_dir(spark, "labelled-cohort"))
    for batch in arrival_batches(spark, root, COHORT_TABLES):
        store.apply_cohort_batch(batch)
    return store.cohort_table().current()


def upsert_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table after all batches were merged into it."""
    store = IncrementalStudy(spark, work_dir(spark, "feature-table"))
    for batch in arrival_batches(spark, root, FEATURE_TABLES):
        store.apply_feature_batch(batch)
    return store.feature_table().current()
