"""The acute-kidney-injury study as a preset: code sets, item lists, windows
and thresholds. Every value here is part of the study definition."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CodeRule:
    """ICD code rule: ``version`` and either an exact code or a prefix."""
    version: int
    code: str
    prefix: bool = False


@dataclass(frozen=True)
class AkiStudy:
    # Inclusion: acute pancreatitis (ICD-9 577.0 exactly, ICD-10 K85*).
    include_codes: tuple = (CodeRule(9, "5770"), CodeRule(10, "K85", prefix=True))
    # Exclusion: chronic kidney disease on any admission (ICD-9 585*, ICD-10 N18*).
    exclude_codes: tuple = (CodeRule(9, "585", prefix=True), CodeRule(10, "N18", prefix=True))
    # Serum creatinine lab items.
    creatinine_items: tuple = (50912, 227427)
    min_age: int = 18
    min_stay_hours: float = 24.0
    # Baseline window around ICU admission, and the 7-day follow-up window.
    baseline_before: str = "INTERVAL 7 DAYS"
    baseline_after: str = "INTERVAL 24 HOURS"
    followup: str = "INTERVAL 7 DAYS"
    # KDIGO creatinine rules: a rise of 0.3 within 48 hours, or 1.5 x baseline.
    rise_span: str = "INTERVAL 48 HOURS"
    rise_delta: float = 0.3
    ratio_factor: float = 1.5
    # KDIGO urine rules, in ml per kg and hour: low output, and the limit of the highest stage.
    low_urine_rate: float = 0.5
    very_low_urine_rate: float = 0.3
    # Feature window: the first 24 hours of the stay.
    feature_window: str = "INTERVAL 24 HOURS"
    # Vital signs, averaged: feature name -> chartevents itemid.
    vitals: tuple = (
        ("heart_rate_mean", 220045),
        ("sbp_mean", 220179),
        ("dbp_mean", 220180),
        ("mbp_mean", 220181),
        ("resp_rate_mean", 220210),
        ("temperature_mean", 223761),
        ("spo2_mean", 220277),
    )
    # Laboratory tests: feature name -> (aggregate, labevents itemids).
    labs: tuple = (
        ("wbc_max", "max", (51301,)),
        ("hematocrit_max", "max", (51221,)),
        ("hemoglobin_max", "max", (51222,)),
        ("platelets_max", "max", (51265,)),
        ("creatinine_max", "max", (50912,)),
        ("bun_max", "max", (51006,)),
        ("aniongap_min", "min", (50868,)),
        ("bicarbonate_max", "max", (50882,)),
        ("calcium_max", "max", (50893,)),
        ("chloride_max", "max", (50902,)),
        ("glucose_max", "max", (50931, 50809)),
        ("sodium_max", "max", (50983,)),
        ("potassium_max", "max", (50971,)),
        ("inr_max", "max", (51237,)),
        ("pt_max", "max", (51274,)),
        ("ptt_max", "max", (51275,)),
        ("alt_max", "max", (50861,)),
        ("ast_max", "max", (50878,)),
        ("alp_max", "max", (50863,)),
        ("bilirubin_total_max", "max", (50885,)),
    )
    # Comorbidity flags: flag name -> ICD code prefixes (either version).
    comorbidities: tuple = (
        ("myocardial_infarct", ("410", "412", "I21", "I22")),
        ("congestive_heart_failure", ("428", "I50")),
        ("peripheral_vascular_disease", ("4439", "I739")),
        ("cerebrovascular_disease", ("430", "I60")),
        ("dementia", ("290", "F00")),
        ("chronic_pulmonary_disease", ("49", "J44")),
        ("rheumatic_disease", ("710", "M05")),
        ("peptic_ulcer_disease", ("531", "K25")),
        ("mild_liver_disease", ("571", "K70")),
        ("severe_liver_disease", ("572", "K72")),
        ("diabetes", ("250", "E11")),
        ("paraplegia", ("344", "G82")),
        ("malignant_cancer", ("19", "C7")),
        ("aids", ("042", "B20")),
    )
    urine_column: str = "urineoutput_24hr"
    id_columns: tuple = ("subject_id", "hadm_id", "stay_id")
    label: str = "aki_outcome"
    text_columns: tuple = ("gender", "race", "insurance", "admission_type")
    sparse_threshold: float = 0.2
    seed: int = field(default=42)

    @property
    def lab_items(self) -> tuple:
        return tuple(sorted({i for _, _, items in self.labs for i in items}))

    @property
    def vital_items(self) -> tuple:
        return tuple(i for _, i in self.vitals)

    @property
    def feature_columns(self) -> list:
        """The 52 columns of the feature table, in order."""
        return (list(self.id_columns) + ["admission_age"] + list(self.text_columns)
                + [self.label, "baseline_scr"] + [n for n, _ in self.vitals]
                + [self.urine_column] + [n for n, _, _ in self.labs]
                + [n for n, _ in self.comorbidities])

    @property
    def candidate_features(self) -> list:
        """All feature-table columns but the ids and the label (48)."""
        skip = set(self.id_columns) | {self.label}
        return [c for c in self.feature_columns if c not in skip]

    @property
    def numeric_features(self) -> list:
        """Candidate features without the text columns (44)."""
        return [c for c in self.candidate_features if c not in self.text_columns]


AKI = AkiStudy()
