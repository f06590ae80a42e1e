"""Batches merged into stored tables give what a full build gives, and a repeated batch changes nothing."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wardflow.functions import exact_mean, exact_sum
from wardflow.jobs import incremental
from wardflow.plans import cohort_sql
from wardflow.plans.incremental import COHORT_TABLES, FEATURE_TABLES, IncrementalStudy, KeyedTable
from wardflow.sources.schemas import SCHEMAS
from wardflow.testing import duckdb_views, frames_equal

NONE = {"upserts": 0, "deletes": 0}


def shuffled(batch, seed):
    return {name: df.repartition(3 + seed).orderBy(F.rand(seed)) for name, df in batch.items()}


def test_feature_table(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = IncrementalStudy(spark, tmp_dir)
    batches = incremental.arrival_batches(spark, root, FEATURE_TABLES, 2)
    for batch in batches:
        assert store.apply_feature_batch(batch)["upserts"] > 0
    for seed in range(2):
        assert store.apply_feature_batch(shuffled(batches[-1], seed)) == NONE
    ok, message = frames_equal(store.feature_table().current(), duckdb_views(root).execute(cohort_sql.BUILD_FEATURE_TABLE_SQL).fetchdf())
    assert ok, message


def test_labelled_cohort(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    ok, message = frames_equal(incremental.upsert_labelled_cohort(spark, root), duckdb_views(root).execute(cohort_sql.LABEL_AKI_OUTCOME_SQL).fetchdf())
    assert ok, message
    store = IncrementalStudy(spark, tmp_dir)
    batch = incremental.arrival_batches(spark, root, COHORT_TABLES, 1)[0]
    store.apply_cohort_batch(batch)
    assert store.apply_cohort_batch(batch) == NONE


def test_sums_do_not_depend_on_order(spark):
    values = [0.1, 0.7, 98.6, 1e17, None, -3.3, 999999.0, 1e-9] * 40
    rows = spark.createDataFrame([(i, x, x if x != 1e17 else None) for i, x in enumerate(values)], "i long, x double, small double")
    found = {tuple(rows.repartition(n).orderBy(F.rand(n)).agg(exact_sum(F.col("small")), exact_mean(F.col("small"))).first()) for n in range(1, 9)}
    assert len(found) == 1
    total, mean = found.pop()
    assert abs(total - sum(x for x in values if x and x != 1e17)) < 1e-6 and mean == total / 240
    assert abs(rows.agg(exact_sum(F.col("x"))).first()[0] - 4e18) < 1e10
    assert tuple(rows.filter("x is null").agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()) == (None, None)


def test_merge_starts_from_files(spark, tmp_dir, monkeypatch):
    """What a merge compares is read from files: its plan does not hold the steps before. Rows made up for the test."""
    plans = []
    merge = KeyedTable.merge

    def watched(self, fresh, scope, scope_col):
        plans.append(fresh._jdf.queryExecution().toString())
        return merge(self, fresh, scope, scope_col)

    monkeypatch.setattr(KeyedTable, "merge", watched)
    day = datetime(2150, 1, 1)
    rows = {"diagnoses_icd": [(1, 1, 1, "5770", 9)], "icustays": [(1, 1, 1, "MICU", "MICU", day, day + timedelta(days=3), 3.0)], "patients": [(1, "F", 60, 2150, None)], "labevents": []}
    batch = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in COHORT_TABLES}
    assert IncrementalStudy(spark, tmp_dir).apply_cohort_batch(batch) == {"upserts": 1, "deletes": 0}
    assert len(plans[0]) < 5_000 and "Join" not in plans[0]
