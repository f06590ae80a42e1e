"""Incremental maintenance of the labelled cohort and the feature table as
raw rows arrive in batches, merging changes by key instead of rebuilding.

Storage is merge-on-read and append-only: a keyed table is a folder of change
records, one new ``version=<n>`` folder per batch that changed anything, each
row an upsert or a delete; the current table is the latest record per key
that is not a delete. Rows of keys a batch does not affect are never
rewritten, and no stored file is ever replaced.

Every study stage is a function of one patient's rows (inclusion, exclusion,
first stay, baseline, label, first-day features and flags), so a batch is
merged by recomputing the stages only for the patients its rows mention,
from everything received so far, and diffing against the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans import cohort as C
from wardflow.plans import features as FT
from wardflow.plans import outcome as O
from wardflow.presets import AKI, AkiStudy
from wardflow.session import work_dir
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import read_if_written

COHORT_TABLES = ("diagnoses_icd", "icustays", "patients", "labevents")
FEATURE_TABLES = COHORT_TABLES + ("admissions", "chartevents", "outputevents")


class KeyedTable:
    """Merge-on-read table of change records keyed by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self.columns = [f.name for f in schema.fields]

    def _records(self) -> DataFrame | None:
        return read_if_written(self.spark, self.path)

    def current(self) -> DataFrame:
        rec = self._records()
        if rec is None:
            return self.spark.createDataFrame([], self.schema)
        latest = rec.groupBy(self.key).agg(
            F.max_by(F.struct("_op", *[c for c in self.columns if c != self.key]),
                     "version").alias("_r"))
        return latest.filter(F.col("_r._op") == "upsert").select(
            self.key, *[F.col(f"_r.{c}").alias(c) for c in self.columns if c != self.key]
        ).select(*self.columns)

    def _next_version(self) -> int:
        rec = self._records()
        if rec is None:
            return 0
        last = rec.agg(F.max("version")).collect()[0][0]
        return 0 if last is None else int(last) + 1

    def merge(self, fresh: DataFrame, scope: DataFrame, scope_col: str) -> dict:
        """Replace the rows of the affected scope (``scope`` holds the distinct
        ``scope_col`` values) by ``fresh``: write only changed rows (upserts)
        and rows that disappeared (deletes). Returns the change counts."""
        others = [c for c in self.columns if c != self.key]
        old = self.current().join(scope, scope_col, "left_semi").select(self.key, F.struct(*others).alias("_old"))
        new = fresh.select(self.key, F.struct(*others).alias("_new"))
        changed = new.join(old, self.key, "full").filter(~F.col("_new").eqNullSafe(F.col("_old")))
        changes = changed.withColumn("_row", F.coalesce("_new", "_old")).select(
            self.key, "_row.*", F.when(F.col("_new").isNull(), "delete").otherwise("upsert").alias("_op")).persist()
        counts = {r["_op"]: r["n"] for r in changes.groupBy("_op").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        if counts:
            changes.write.parquet(f"{self.path}/version={self._next_version()}")
        changes.unpersist()
        return {"upserts": counts.get("upsert", 0), "deletes": counts.get("delete", 0)}


class InputLog:
    """Everything received so far, per raw table (exact copies collapse)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, batch: dict) -> None:
        """Append the batch's rows (a repeated batch adds only exact copies,
        which readers collapse)."""
        for name, df in batch.items():
            df.select(*[f.name for f in SCHEMAS[name].fields]).write.mode("append").parquet(
                f"{self.path}/{name}")

    def table(self, name: str, patients: DataFrame | None = None) -> DataFrame:
        df = read_if_written(self.spark, f"{self.path}/{name}", SCHEMAS[name])
        if df is None:
            df = self.spark.createDataFrame([], SCHEMAS[name])
        df = df.select(*[f.name for f in SCHEMAS[name].fields]).distinct()
        if patients is not None and "subject_id" in df.columns:
            df = df.join(patients, "subject_id", "left_semi")
        return df


def touched_patients(batch: dict) -> DataFrame:
    """Distinct subject_id of every row in the batch."""
    parts = [df.select("subject_id") for df in batch.values() if "subject_id" in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("subject_id").isNotNull()).distinct()


class IncrementalStudy:
    """Keeps the labelled cohort (by subject_id) and the feature table (by
    stay_id) current under batches of raw rows."""

    def __init__(self, spark: SparkSession, path: str, study: AkiStudy = AKI):
        self.spark, self.study = spark, study
        self.inputs = InputLog(spark, f"{path}/inputs")
        self.path = path
        self._cohort = None
        self._features = None

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        """A frame that a merge uses several times, computed once and read from files. Later plans
        then start at the files; they do not hold all the steps before, once for each use."""
        path = work_dir(self.spark, f"merge-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _labelled(self, who: DataFrame, keep=lambda df, name: df) -> DataFrame:
        t = {n: self.inputs.table(n, who) for n in COHORT_TABLES}
        cohort = keep(C.build_cohort(t["icustays"], t["patients"], t["diagnoses_icd"],
                                     t["labevents"], self.study), "cohort")
        return keep(O.label_outcome(cohort, t["labevents"], self.study), "labelled")

    def _features_for(self, who: DataFrame, keep=lambda df, name: df) -> DataFrame:
        lab = self._labelled(who, keep)
        t = {n: self.inputs.table(n, who) for n in FEATURE_TABLES}
        # admissions are keyed by hadm_id; restrict through their subject_id
        return keep(FT.build_feature_table(lab, t["patients"], t["admissions"], t["diagnoses_icd"],
                                           t["labevents"], t["chartevents"], t["outputevents"], self.study), "features")

    def cohort_table(self) -> KeyedTable:
        if self._cohort is None:
            lab_schema = self._labelled(self.spark.createDataFrame([], "subject_id long")).schema
            self._cohort = KeyedTable(self.spark, f"{self.path}/labelled_cohort", "subject_id",
                                      lab_schema)
        return self._cohort

    def feature_table(self) -> KeyedTable:
        if self._features is None:
            schema = self._features_for(self.spark.createDataFrame([], "subject_id long")).schema
            self._features = KeyedTable(self.spark, f"{self.path}/feature_table", "stay_id", schema)
        return self._features

    def apply_cohort_batch(self, batch: dict) -> dict:
        """Merge one batch into the labelled cohort; returns change counts."""
        self.inputs.add(batch)
        who = self._written(touched_patients(batch), "patients")
        return self.cohort_table().merge(self._labelled(who, self._written), who, "subject_id")

    def apply_feature_batch(self, batch: dict) -> dict:
        """Merge one batch into the feature table; returns change counts."""
        self.inputs.add(batch)
        who = self._written(touched_patients(batch), "patients")
        return self.feature_table().merge(self._features_for(who, self._written), who, "subject_id")
