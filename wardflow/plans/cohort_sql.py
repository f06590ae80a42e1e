"""Reference SQL (DuckDB dialect) for the cohort, outcome and feature stages,
written independently of the Spark plans: correlated subqueries and self-joins
instead of windows and broadcasts. Tests compare the Spark jobs with these
over the same tables, registered as views under their table names."""

_CODES = """
inc AS (SELECT DISTINCT hadm_id FROM diagnoses_icd
        WHERE (icd_version = 9 AND upper(icd_code) = '5770')
           OR (icd_version = 10 AND starts_with(upper(icd_code), 'K85'))),
exc AS (SELECT DISTINCT subject_id FROM diagnoses_icd
        WHERE (icd_version = 9 AND starts_with(upper(icd_code), '585'))
           OR (icd_version = 10 AND starts_with(upper(icd_code), 'N18'))),
"""

_ELIGIBLE = _CODES + """
el AS (
  SELECT i.subject_id, i.hadm_id, i.stay_id, i.intime, i.outtime,
         CAST(year(i.intime) - p.anchor_year + p.anchor_age AS INTEGER) AS admission_age,
         CAST(epoch_us(i.outtime) - epoch_us(i.intime) AS DOUBLE) / 3600000000.0::DOUBLE AS los_hours
  FROM icustays i JOIN patients p ON i.subject_id = p.subject_id
  WHERE i.hadm_id IN (SELECT hadm_id FROM inc)
    AND i.subject_id NOT IN (SELECT subject_id FROM exc)
    AND i.intime IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS INTEGER) AS stay_rank
  FROM el WHERE admission_age >= 18 AND los_hours >= 24),
"""

_CREAT = """
creat AS (SELECT * FROM labevents
          WHERE itemid IN (50912, 227427) AND valuenum IS NOT NULL AND valuenum > 0),
"""

_COHORT = _ELIGIBLE + _CREAT + """
cohort AS (
  SELECT c.subject_id, c.hadm_id, c.stay_id, c.intime, c.outtime, c.admission_age,
         (SELECT min(l.valuenum) FROM creat l
          WHERE l.subject_id = c.subject_id
            AND l.charttime BETWEEN c.intime - INTERVAL 7 DAY AND c.intime + INTERVAL 24 HOUR) AS baseline_scr
  FROM ranked c WHERE stay_rank = 1),
"""

_SCORED = _COHORT + """
meas AS (
  SELECT DISTINCT l.labevent_id, c.subject_id, c.stay_id, c.intime, l.charttime, l.valuenum, c.baseline_scr
  FROM cohort c JOIN creat l ON l.subject_id = c.subject_id
  WHERE l.charttime BETWEEN c.intime AND c.intime + INTERVAL 7 DAY),
scored AS (
  SELECT m.*,
         (SELECT min(t.valuenum) FROM meas t
          WHERE t.stay_id = m.stay_id
            AND t.charttime BETWEEN m.charttime - INTERVAL 48 HOUR AND m.charttime) AS trailing_min
  FROM meas m),
fires AS (
  SELECT *, valuenum - trailing_min AS rise,
         CASE WHEN valuenum - trailing_min >= 0.3::DOUBLE THEN 1 ELSE 0 END AS rise_fired,
         valuenum / baseline_scr AS ratio,
         CASE WHEN valuenum / baseline_scr >= 1.5::DOUBLE THEN 1 ELSE 0 END AS ratio_fired
  FROM scored),
summary AS (
  SELECT stay_id, count(*) AS n_measurements, max(rise_fired) AS rise_fired,
         max(ratio_fired) AS ratio_fired, max(greatest(rise_fired, ratio_fired)) AS aki,
         min(CASE WHEN rise_fired = 1 OR ratio_fired = 1 THEN charttime END) AS onset_time
  FROM fires GROUP BY stay_id),
labelled AS (
  SELECT c.*, CAST(coalesce(s.aki, 0) AS INTEGER) AS aki_outcome
  FROM cohort c LEFT JOIN summary s ON c.stay_id = s.stay_id),
"""


def _q(ctes: str, body: str) -> str:
    return "WITH " + ctes.rstrip().rstrip(",") + "\n" + body


PANCREATITIS_ADMISSIONS_SQL = """
SELECT hadm_id, min(subject_id) AS subject_id, count(*) AS n_codes
FROM diagnoses_icd
WHERE (icd_version = 9 AND upper(icd_code) = '5770')
   OR (icd_version = 10 AND starts_with(upper(icd_code), 'K85'))
GROUP BY hadm_id
"""

RENAL_HISTORY_PATIENTS_SQL = """
SELECT subject_id, count(DISTINCT hadm_id) AS n_admissions
FROM diagnoses_icd
WHERE (icd_version = 9 AND starts_with(upper(icd_code), '585'))
   OR (icd_version = 10 AND starts_with(upper(icd_code), 'N18'))
GROUP BY subject_id
"""

ICU_STAY_MEASURES_SQL = """
SELECT i.stay_id, i.subject_id, i.hadm_id,
       CAST(year(i.intime) - p.anchor_year + p.anchor_age AS INTEGER) AS admission_age,
       CAST(epoch_us(i.outtime) - epoch_us(i.intime) AS DOUBLE) / 3600000000.0::DOUBLE AS los_hours
FROM icustays i LEFT JOIN patients p ON i.subject_id = p.subject_id
"""

ELIGIBLE_STAYS_SQL = _q(_ELIGIBLE, """
SELECT stay_id, subject_id, hadm_id, intime, admission_age, los_hours, stay_rank FROM ranked
""")

FIRST_STAY_PER_PATIENT_SQL = """
WITH r AS (
  SELECT subject_id, stay_id, hadm_id, intime,
         row_number() OVER (PARTITION BY subject_id ORDER BY intime NULLS LAST, stay_id) AS rn,
         count(*) OVER (PARTITION BY subject_id) AS n_stays
  FROM icustays)
SELECT subject_id, stay_id, hadm_id, intime, n_stays FROM r WHERE rn = 1
"""

VALID_CREATININE_VALUES_SQL = """
SELECT DISTINCT labevent_id, subject_id, hadm_id, itemid, charttime, valuenum
FROM labevents
WHERE itemid IN (50912, 227427) AND valuenum IS NOT NULL AND valuenum > 0
"""

BUILD_AKI_COHORT_SQL = _q(_COHORT, """
SELECT subject_id, hadm_id, stay_id, intime, outtime, admission_age, baseline_scr FROM cohort
""")

BASELINE_CREATININE_SQL = _q(_COHORT, """
SELECT c.subject_id, c.stay_id, c.baseline_scr,
       (SELECT count(DISTINCT l.labevent_id) FROM creat l
        WHERE l.subject_id = c.subject_id
          AND l.charttime BETWEEN c.intime - INTERVAL 7 DAY AND c.intime + INTERVAL 24 HOUR) AS n_values
FROM cohort c
""")

COHORT_ATTRITION_SQL = _q(_CODES + """
flags AS (
  SELECT i.stay_id, i.subject_id,
         i.hadm_id IN (SELECT hadm_id FROM inc) AS r2,
         p.subject_id IS NOT NULL AS r3,
         i.subject_id NOT IN (SELECT subject_id FROM exc) AS r4,
         coalesce(year(i.intime) - p.anchor_year + p.anchor_age >= 18, false) AS r5,
         coalesce(CAST(epoch_us(i.outtime) - epoch_us(i.intime) AS DOUBLE) / 3600000000.0::DOUBLE >= 24, false) AS r6
  FROM icustays i LEFT JOIN patients p ON i.subject_id = p.subject_id),
steps AS (
  SELECT 1 AS step_no, 'all_stays' AS step, stay_id, subject_id FROM flags
  UNION ALL SELECT 2, 'pancreatitis_admission', stay_id, subject_id FROM flags WHERE r2
  UNION ALL SELECT 3, 'known_patient', stay_id, subject_id FROM flags WHERE r2 AND r3
  UNION ALL SELECT 4, 'no_kidney_history', stay_id, subject_id FROM flags WHERE r2 AND r3 AND r4
  UNION ALL SELECT 5, 'adult', stay_id, subject_id FROM flags WHERE r2 AND r3 AND r4 AND r5
  UNION ALL SELECT 6, 'stay_24h', stay_id, subject_id FROM flags WHERE r2 AND r3 AND r4 AND r5 AND r6
  UNION ALL SELECT 7, 'first_eligible', min(stay_id), subject_id FROM flags
            WHERE r2 AND r3 AND r4 AND r5 AND r6 GROUP BY subject_id),
""", """
SELECT CAST(step_no AS INTEGER) AS step_no, step, count(*) AS n_stays,
       count(DISTINCT subject_id) AS n_patients
FROM steps GROUP BY step_no, step
""")

LABEL_AKI_OUTCOME_SQL = _q(_SCORED, """
SELECT subject_id, hadm_id, stay_id, intime, outtime, admission_age, baseline_scr, aki_outcome
FROM labelled
""")

CREATININE_TRAILING_MIN_SQL = _q(_SCORED, """
SELECT labevent_id, stay_id, charttime, valuenum, trailing_min, rise, CAST(rise_fired AS INTEGER) AS rise_fired
FROM fires
""")

BASELINE_RATIO_FLAGS_SQL = _q(_SCORED, """
SELECT labevent_id, stay_id, valuenum, baseline_scr, ratio, CAST(ratio_fired AS INTEGER) AS ratio_fired
FROM fires
""")

AKI_RULE_BREAKDOWN_SQL = _q(_SCORED, """
SELECT c.stay_id, coalesce(s.n_measurements, 0) AS n_measurements,
       CAST(coalesce(s.rise_fired, 0) AS INTEGER) AS rise_fired,
       CAST(coalesce(s.ratio_fired, 0) AS INTEGER) AS ratio_fired,
       CAST(c.baseline_scr IS NULL AS INTEGER) AS baseline_missing,
       CAST(coalesce(s.aki, 0) AS INTEGER) AS aki_outcome
FROM cohort c LEFT JOIN summary s ON c.stay_id = s.stay_id
""")

TIME_TO_AKI_SQL = _q(_SCORED, """
SELECT c.stay_id, CAST(coalesce(s.aki, 0) AS INTEGER) AS aki_outcome, s.onset_time,
       CAST(epoch_us(s.onset_time) - epoch_us(c.intime) AS DOUBLE) / 3600000000.0::DOUBLE AS hours_to_onset
FROM cohort c LEFT JOIN summary s ON c.stay_id = s.stay_id
""")

ATTACH_OUTCOME_DEFAULT_SQL = _q(_SCORED, """
SELECT c.stay_id, CAST(s.stay_id IS NOT NULL AS INTEGER) AS has_measurements,
       CAST(coalesce(s.aki, 0) AS INTEGER) AS aki_outcome
FROM cohort c LEFT JOIN summary s ON c.stay_id = s.stay_id
""")

_VITALS = _SCORED + """
ce AS (SELECT DISTINCT c.stay_id, e.*
       FROM labelled c JOIN chartevents e ON e.stay_id = c.stay_id
       WHERE e.charttime BETWEEN c.intime AND c.intime + INTERVAL 24 HOUR AND e.valuenum IS NOT NULL),
vitals AS (
  SELECT c.stay_id,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220045) AS heart_rate_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220179) AS sbp_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220180) AS dbp_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220181) AS mbp_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220210) AS resp_rate_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 223761) AS temperature_mean,
    (SELECT avg(valuenum) FROM ce WHERE ce.stay_id = c.stay_id AND itemid = 220277) AS spo2_mean
  FROM labelled c),
"""

_LAB_ITEMS = [
    ("wbc_max", "max", "51301"), ("hematocrit_max", "max", "51221"),
    ("hemoglobin_max", "max", "51222"), ("platelets_max", "max", "51265"),
    ("creatinine_max", "max", "50912"), ("bun_max", "max", "51006"),
    ("aniongap_min", "min", "50868"), ("bicarbonate_max", "max", "50882"),
    ("calcium_max", "max", "50893"), ("chloride_max", "max", "50902"),
    ("glucose_max", "max", "50931, 50809"), ("sodium_max", "max", "50983"),
    ("potassium_max", "max", "50971"), ("inr_max", "max", "51237"), ("pt_max", "max", "51274"),
    ("ptt_max", "max", "51275"), ("alt_max", "max", "50861"), ("ast_max", "max", "50878"),
    ("alp_max", "max", "50863"), ("bilirubin_total_max", "max", "50885"),
]

_LABS = _VITALS + """
le AS (SELECT c.stay_id, e.itemid, e.valuenum
       FROM labelled c JOIN labevents e ON e.subject_id = c.subject_id
       WHERE e.charttime BETWEEN c.intime AND c.intime + INTERVAL 24 HOUR AND e.valuenum IS NOT NULL),
labs AS (
  SELECT c.stay_id,
""" + ",\n".join(
    f"    (SELECT {agg}(valuenum) FROM le WHERE le.stay_id = c.stay_id AND itemid IN ({items})) AS {name}"
    for name, agg, items in _LAB_ITEMS) + """
  FROM labelled c),
oe AS (SELECT DISTINCT c.stay_id AS cstay, e.*
       FROM labelled c JOIN outputevents e ON e.stay_id = c.stay_id
       WHERE e.charttime BETWEEN c.intime AND c.intime + INTERVAL 24 HOUR),
urine AS (SELECT c.stay_id, (SELECT sum(value) FROM oe WHERE oe.cstay = c.stay_id) AS urineoutput_24hr
          FROM labelled c),
"""

_FLAGS = [
    ("myocardial_infarct", ["410", "412", "I21", "I22"]),
    ("congestive_heart_failure", ["428", "I50"]),
    ("peripheral_vascular_disease", ["4439", "I739"]),
    ("cerebrovascular_disease", ["430", "I60"]),
    ("dementia", ["290", "F00"]),
    ("chronic_pulmonary_disease", ["49", "J44"]),
    ("rheumatic_disease", ["710", "M05"]),
    ("peptic_ulcer_disease", ["531", "K25"]),
    ("mild_liver_disease", ["571", "K70"]),
    ("severe_liver_disease", ["572", "K72"]),
    ("diabetes", ["250", "E11"]),
    ("paraplegia", ["344", "G82"]),
    ("malignant_cancer", ["19", "C7"]),
    ("aids", ["042", "B20"]),
]


def _flag(prefixes):
    return " OR ".join(f"starts_with(upper(d.icd_code), '{p}')" for p in prefixes)


_ALL = _LABS + """
flags AS (
  SELECT c.subject_id,
""" + ",\n".join(
    f"    CAST(coalesce(max(CASE WHEN {_flag(ps)} THEN 1 ELSE 0 END), 0) AS INTEGER) AS {name}"
    for name, ps in _FLAGS) + """
  FROM (SELECT DISTINCT subject_id FROM labelled) c
  LEFT JOIN diagnoses_icd d ON d.subject_id = c.subject_id
  GROUP BY c.subject_id),
features AS (
  SELECT c.subject_id, c.hadm_id, c.stay_id, c.admission_age, p.gender, a.race, a.insurance,
         a.admission_type, c.aki_outcome, c.baseline_scr,
         v.heart_rate_mean, v.sbp_mean, v.dbp_mean, v.mbp_mean, v.resp_rate_mean,
         v.temperature_mean, v.spo2_mean, u.urineoutput_24hr,
""" + ", ".join(f"l.{n}" for n, _, _ in _LAB_ITEMS) + ",\n" + \
    ", ".join(f"f.{n}" for n, _ in _FLAGS) + """
  FROM labelled c
  JOIN patients p ON p.subject_id = c.subject_id
  JOIN admissions a ON a.hadm_id = c.hadm_id
  LEFT JOIN vitals v ON v.stay_id = c.stay_id
  LEFT JOIN urine u ON u.stay_id = c.stay_id
  LEFT JOIN labs l ON l.stay_id = c.stay_id
  LEFT JOIN flags f ON f.subject_id = c.subject_id),
"""

FIRST_DAY_VITALS_SQL = _q(_VITALS, "SELECT * FROM vitals")
FIRST_DAY_LABS_SQL = _q(_LABS, "SELECT * FROM labs")
FIRST_DAY_URINE_OUTPUT_SQL = _q(_LABS, "SELECT * FROM urine")
COMORBIDITY_FLAGS_SQL = _q(_ALL, "SELECT * FROM flags")
COHORT_DEMOGRAPHICS_SQL = _q(_SCORED, """
SELECT c.stay_id, c.subject_id, c.hadm_id, c.admission_age, p.gender, a.race, a.insurance,
       a.admission_type
FROM labelled c JOIN patients p ON p.subject_id = c.subject_id
JOIN admissions a ON a.hadm_id = c.hadm_id
""")
BUILD_FEATURE_TABLE_SQL = _q(_ALL, "SELECT * FROM features")
FEATURE_TABLE_CTES = _ALL

STREAM_LAB_RESULTS_SQL = "SELECT DISTINCT * FROM labevents"

STREAM_COHORT_ENTRY_SQL = _q(_COHORT, """
SELECT subject_id, hadm_id, stay_id, intime, outtime, admission_age FROM cohort
""")

STREAM_CREATININE_ALERTS_SQL = _q(_SCORED, """
SELECT c.subject_id, c.stay_id, s.onset_time AS alert_time,
       CAST(epoch_us(s.onset_time) - epoch_us(c.intime) AS DOUBLE) / 3600000000.0::DOUBLE AS hours_after_intime
FROM cohort c JOIN summary s ON c.stay_id = s.stay_id WHERE s.aki = 1
""")
