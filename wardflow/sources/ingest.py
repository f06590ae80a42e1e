"""Ingestion: read raw tables with declared schemas, validate rows, move bad
rows to a quarantine with their table and reasons, keep one row of each set
of exact copies, and write clean typed tables.

Validation is column expressions plus left joins to the parent tables' key
sets; each table is written twice (clean, quarantine). The summary counts come
from the written files, so no raw table is held in memory."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import read_table

INGEST_TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "labevents",
                 "chartevents", "outputevents", "d_items", "model_scores"]
ID_COLUMNS = ["subject_id", "hadm_id", "stay_id", "labevent_id", "itemid", "model"]
# Referenced key -> parent table that must hold it.
PARENTS = {"subject_id": "patients", "hadm_id": "admissions", "stay_id": "icustays",
           "itemid": "d_items"}
TIME_COLUMNS = {"icustays": "intime", "labevents": "charttime", "chartevents": "charttime",
                "outputevents": "charttime"}


def _reasons(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    checks = []
    for c in ID_COLUMNS:
        if c in df.columns and not (name == "labevents" and c == "hadm_id"):
            checks.append((F.col(c).isNull(), f"null_{c}"))
    if name in TIME_COLUMNS:
        t = TIME_COLUMNS[name]
        checks.append((F.col(t).isNull(), f"null_{t}"))
    if name == "icustays":
        checks.append((F.coalesce(F.col("outtime") < F.col("intime"), F.lit(False)),
                       "outtime_before_intime"))
    out = df
    for key, parent in PARENTS.items():
        if key in df.columns and parent != name:
            keys = read_table(spark, root, parent).select(key).filter(F.col(key).isNotNull()) \
                .distinct().withColumn(f"_has_{key}", F.lit(True))
            out = out.join(keys, key, "left")
            checks.append((F.col(key).isNotNull() & F.col(f"_has_{key}").isNull(),
                           f"unknown_{key}"))
    reason = F.concat_ws(",", *[F.when(cond, F.lit(label)) for cond, label in checks])
    return out.withColumn("_reason", reason).drop(*[c for c in out.columns if c.startswith("_has_")])


def ingest_table(spark: SparkSession, root: str, name: str, run_dir: str) -> DataFrame:
    """Validate and write one table; returns its one-row summary."""
    raw = read_table(spark, root, name)
    cols = raw.columns
    checked = _reasons(spark, root, name, raw)
    bad = checked.filter(F.col("_reason") != "")
    good = checked.filter(F.col("_reason") == "").select(*cols)
    clean = good.distinct()
    (bad.select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *cols)
     .write.parquet(f"{run_dir}/quarantine/{name}"))
    clean.write.parquet(f"{run_dir}/clean/{name}")
    read = raw.count()
    n_bad, written = (spark.read.parquet(f"{run_dir}/{kind}/{name}").count() for kind in ("quarantine", "clean"))
    return spark.createDataFrame(
        [(name, read, n_bad, read - n_bad - written, written)],
        "table_name string, rows_read long, rows_bad long, rows_copies long, rows_written long")


def ingest_clinical_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Ingest all nine tables into a new run folder below ``out_dir``
    (clean/<table>, quarantine/<table>) and append the run to ``out_dir/_runs``.
    A rerun supersedes the earlier output: ``latest_run`` names the newest
    complete run, and nothing already written is deleted."""
    run_dir = f"{out_dir.rstrip('/')}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    parts = [ingest_table(spark, root, n, run_dir) for n in INGEST_TABLES]
    summary = reduce(lambda a, b: a.unionByName(b), parts)
    spark.createDataFrame([(run_dir, time.time())], "run_dir string, finished double") \
        .write.mode("append").parquet(f"{out_dir.rstrip('/')}/_runs")
    return summary


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest complete ingestion run below ``out_dir``."""
    runs = spark.read.parquet(f"{out_dir.rstrip('/')}/_runs")
    return runs.orderBy(F.col("finished").desc()).first()["run_dir"]
