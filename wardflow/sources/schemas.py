"""Declared schemas of the raw clinical tables (types as a hospital export
delivers them: BIGINT ids, zone-less microsecond timestamps)."""

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PATIENTS = _schema(("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
                   ("dod", TS))
ADMISSIONS = _schema(("hadm_id", L), ("subject_id", L), ("admittime", TS), ("dischtime", TS),
                     ("admission_type", S), ("insurance", S), ("race", S), ("marital_status", S))
ICUSTAYS = _schema(("stay_id", L), ("subject_id", L), ("hadm_id", L), ("first_careunit", S),
                   ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D))
DIAGNOSES_ICD = _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S),
                        ("icd_version", I))
LABEVENTS = _schema(("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L),
                    ("itemid", L), ("charttime", TS), ("storetime", TS), ("value", S),
                    ("valuenum", D), ("valueuom", S), ("ref_range_lower", D),
                    ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S))
CHARTEVENTS = _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L),
                      ("charttime", TS), ("storetime", TS), ("itemid", L), ("value", S),
                      ("valuenum", D), ("valueuom", S), ("warning", I))
OUTPUTEVENTS = _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L),
                       ("charttime", TS), ("storetime", TS), ("itemid", L), ("value", D),
                       ("valueuom", S))
WEIGHTEVENTS = _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L),
                       ("charttime", TS), ("storetime", TS), ("weight_type", S), ("weight_kg", D))
D_ITEMS = _schema(("itemid", L), ("label", S), ("abbreviation", S), ("linksto", S),
                  ("category", S), ("unitname", S))
MODEL_SCORES = _schema(("model", S), ("stay_id", L), ("score", D), ("predicted", I),
                       ("outcome", I))

SCHEMAS = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "labevents": LABEVENTS,
    "chartevents": CHARTEVENTS,
    "outputevents": OUTPUTEVENTS,
    "weightevents": WEIGHTEVENTS,
    "d_items": D_ITEMS,
    "model_scores": MODEL_SCORES,
}
