"""Irregular observations as a regular hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import hours_between
from wardflow.operators.joins import events_in_window
from wardflow.operators.pivots import pivot_items
from wardflow.presets import AKI, AkiStudy


def hourly_vital_series(stays: DataFrame, chartevents: DataFrame, study: AkiStudy = AKI) -> DataFrame:
    """One row per stay and hour that begins before ``outtime``: the mean of each vital sign in that hour, else the value
    of the latest earlier hour that had one, and how many were measured (n_measured).

    The grid of hours comes from each stay's length, so hours without any observation have their row too."""
    names = [name.removesuffix("_mean") for name, _ in study.vitals]
    timed = stays.select("stay_id", "intime", F.ceil(hours_between("intime", "outtime")).cast("int").alias("hours"))
    grid = timed.filter("hours > 0").select("stay_id", "intime", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("hour"))

    observed = chartevents.filter(F.col("itemid").isin(list(study.vital_items)) & F.col("valuenum").isNotNull())
    joined = events_in_window(timed, observed, "stay_id", "charttime", lambda e: e("intime"), lambda e: e("intime") + F.make_dt_interval(F.lit(0), e("hours")))
    hour = F.floor(hours_between("ep.intime", "ev.charttime")).cast("int")
    rows = joined.select("ev.*", hour.alias("hour")).dropDuplicates().withColumn("slot", F.struct("stay_id", "hour"))
    means = pivot_items(rows, "slot", "itemid", "valuenum", [(name, "avg", (item,)) for name, (_, item) in zip(names, study.vitals)])
    series = grid.join(means.select("slot.*", *names), ["stay_id", "hour"], "left")

    so_far = Window.partitionBy("stay_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    measured = sum((F.col(name).isNotNull().cast("int") for name in names), F.lit(0))
    return series.select("stay_id", "hour", (F.col("intime") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("hour_start"), measured.alias("n_measured"),
                         *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in names])
