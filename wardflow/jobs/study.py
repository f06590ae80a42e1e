"""A study over one table root, with its stage tables built once and shared.

The cohort, the labelled cohort, the per-stay rule summary and the feature
table are published as checkpointed stage tables; jobs that need them read
the stage instead of recomputing the upstream plan."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.joins import right_sized
from wardflow.plans import cohort as C
from wardflow.plans import features as FT
from wardflow.plans import outcome as O
from wardflow.plans import preparation as P
from wardflow.plans.imputation import fit_chained_imputer
from wardflow.session import work_dir
from wardflow.sources.csv import write_single_csv
from wardflow.presets import AKI, AkiStudy
from wardflow.sources.stage import publish_stage
from wardflow.sources.tables import ClinicalTables


class Study:
    def __init__(self, spark: SparkSession, root: str, preset: AkiStudy = AKI):
        self.spark = spark
        self.root = root
        self.preset = preset
        self.t = ClinicalTables(spark, root)
        self._stages: dict[str, DataFrame] = {}
        self.suffix = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:8]  # keeps the views of two studies apart
        self.outputs: dict[str, str] = {}
        self.fitted: dict[str, object] = {}

    def stage(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = publish_stage(build(), f"{name}_{self.suffix}")
        return self._stages[name]

    @property
    def cohort(self) -> DataFrame:
        t, p = self.t, self.preset
        return self.stage("aki_cohort", lambda: C.build_cohort(
            t.icustays, t.patients, t.diagnoses_icd, t.labevents, p))

    @property
    def rule_summary(self) -> DataFrame:
        return self.stage("aki_rule_summary", lambda: O.stay_rule_summary(
            self.cohort, self.t.labevents, self.preset))

    @property
    def labelled(self) -> DataFrame:
        return self.stage("aki_labelled_cohort", lambda: O.label_outcome(
            self.cohort, self.t.labevents, self.preset, summary=self.rule_summary))

    @property
    def features(self) -> DataFrame:
        t, p = self.t, self.preset
        return self.stage("aki_feature_table", lambda: FT.build_feature_table(
            self.labelled, t.patients, t.admissions, t.diagnoses_icd, t.labevents,
            t.chartevents, t.outputevents, p))

    def csv(self, name: str, table: DataFrame) -> str:
        """Folder of the table's headed CSV file, ordered by patient; written when first asked for."""
        if name not in self.outputs:
            self.outputs[name] = write_single_csv(table, work_dir(self.spark, name), ["subject_id"])
        return self.outputs[name]

    @property
    def coded(self) -> DataFrame:
        """The feature table with the text columns replaced by their codes."""
        return self.stage("aki_coded_features", lambda: P.coded_table(self.features, self.preset))

    @property
    def sparse_report(self) -> DataFrame:
        return self.stage("aki_sparse_report", lambda: P.sparse_feature_report(self.coded, self.preset))

    @property
    def kept(self) -> list:
        if "kept" not in self.fitted:
            dropped = {r["feature"] for r in self.sparse_report.filter("dropped").collect()}
            self.fitted["kept"] = [c for c in self.preset.candidate_features if c not in dropped]
        return self.fitted["kept"]

    @property
    def imputer(self):
        if "imputer" not in self.fitted:
            self.fitted["imputer"] = fit_chained_imputer(self.coded, self.kept)
        return self.fitted["imputer"]

    @property
    def prepared(self) -> DataFrame:
        """Ids, label and the kept features, complete (wide)."""
        ids = list(self.preset.id_columns) + [self.preset.label]

        def build():
            return self.imputer.transform(self.coded, keep=ids)

        return self.stage("aki_prepared", build)

    @property
    def split(self) -> DataFrame:
        """stay_id, aki_outcome, part: the 70/30 stratified split."""
        return self.stage("aki_split", lambda: P.stratified_split(
            self.features.select("stay_id", self.preset.label), self.preset.label, "stay_id",
            0.3, self.preset.seed))

    @property
    def folds(self) -> DataFrame:
        return self.stage("aki_folds", lambda: P.stratified_folds(
            self.split.filter("part = 'train'").select("stay_id", self.preset.label),
            self.preset.label, "stay_id", 5, self.preset.seed))

    @property
    def model_features(self) -> list:
        """Model inputs: the prepared features that carry any information."""
        return [c for c in self.imputer.features]

    @property
    def model_input(self) -> DataFrame:
        """Prepared rows, each feature standardised over all rows, with part."""
        def build():
            prep = self.prepared
            feats = self.model_features
            stats = P.fit_standardizer(prep, feats)
            z = P.standardize_columns(prep, stats, keep=["stay_id", self.preset.label])
            rows = z.join(self.split.select("stay_id", "part"), "stay_id")
            # Model fits scan these rows many times: size partitions to the data.
            return right_sized(rows, prep.count())
        return self.stage("aki_model_input", build)


_STUDIES: dict[tuple, Study] = {}


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Changes when files are added to the folder or replaced by others of another size."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    summary = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def study_for(spark: SparkSession, root: str, preset: AkiStudy = AKI) -> Study:
    """The shared Study of (session, root, preset)."""
    key = (id(spark), root.rstrip("/"), preset, folder_state(spark, root))
    s = _STUDIES.get(key)
    if s is None or s.spark.sparkContext._jsc is None:
        s = Study(spark, root, preset)
        _STUDIES[key] = s
    return s


def forget_studies() -> None:
    _STUDIES.clear()
