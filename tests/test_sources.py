"""Streams over tables stored as folders, missing and broken stores, and the ordered CSV file."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.models.boosting import BoostedModel
from wardflow.sources.csv import write_single_csv
from wardflow.sources.schemas import LABEVENTS
from wardflow.sources.tables import read_if_written
from wardflow.streaming import jobs as SJ


def test_stream_reads_a_folder_as_it_grows(spark, data_dir, tmp_dir):
    rows = spark.read.schema(LABEVENTS).parquet(os.path.join(data_dir, "sf0.001", "labevents.parquet"))
    table, out, ckpt = f"{tmp_dir}/labevents.parquet", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    parts = [rows.filter(F.col("labevent_id") % 3 == i) for i in range(3)]
    parts[0].repartition(2).write.parquet(table)
    SJ.run_lab_results(spark, tmp_dir, out, ckpt)
    parts[1].unionAll(parts[0].limit(5)).write.mode("append").parquet(table)  # with some copies
    SJ.run_lab_results(spark, tmp_dir, out, ckpt)
    parts[2].write.mode("append").parquet(table)
    SJ.run_lab_results(spark, tmp_dir, out, ckpt)
    found = spark.read.schema(LABEVENTS).parquet(out)
    assert found.count() == rows.select("labevent_id").distinct().count()
    assert found.exceptAll(rows).count() == 0


def test_only_a_missing_table_counts_as_empty(spark, tmp_dir):
    assert read_if_written(spark, f"{tmp_dir}/none") is None
    os.makedirs(f"{tmp_dir}/broken")
    with open(f"{tmp_dir}/broken/part-0.parquet", "w") as f:
        f.write("no parquet")
    with pytest.raises(Exception):
        read_if_written(spark, f"{tmp_dir}/broken").count()


def test_csv_file_is_ordered(spark, tmp_dir):
    write_single_csv(spark.range(1000).repartition(7), f"{tmp_dir}/csv", ["id"])
    files = [x for x in os.listdir(f"{tmp_dir}/csv") if x.endswith(".csv")]
    assert len(files) == 1
    with open(f"{tmp_dir}/csv/{files[0]}") as f:
        assert f.read().split() == ["id", *map(str, range(1000))]


def test_importances_sum_gains_over_trees():
    model = BoostedModel(params=None, features=["a", "b"], cuts=[], gains=np.array([[9.0, 1.0], [0.0, 2.0]]))
    assert model.feature_importances().tolist() == [0.75, 0.25]
