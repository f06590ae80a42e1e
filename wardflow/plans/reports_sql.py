"""Reference SQL (DuckDB) for the study-table reports and preparation jobs."""

from wardflow.plans.cohort_sql import FEATURE_TABLE_CTES, _FLAGS, _LAB_ITEMS, _q

_NUMERIC = (["admission_age", "baseline_scr", "heart_rate_mean", "sbp_mean", "dbp_mean",
             "mbp_mean", "resp_rate_mean", "temperature_mean", "spo2_mean", "urineoutput_24hr"]
            + [n for n, _, _ in _LAB_ITEMS] + [n for n, _ in _FLAGS])
_CANDIDATES = (["admission_age", "gender", "race", "insurance", "admission_type", "baseline_scr",
                "heart_rate_mean", "sbp_mean", "dbp_mean", "mbp_mean", "resp_rate_mean",
                "temperature_mean", "spo2_mean", "urineoutput_24hr"]
               + [n for n, _, _ in _LAB_ITEMS] + [n for n, _ in _FLAGS])


def _long(cols, extra=""):
    return "\nUNION ALL\n".join(
        f"SELECT {extra}'{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features" for c in cols)


AKI_INCIDENCE_BY_GROUP_SQL = _q(FEATURE_TABLE_CTES, """
SELECT gender, admission_type, count(*) AS n_stays,
       count(*) FILTER (WHERE aki_outcome = 1) AS n_aki,
       (count(*) FILTER (WHERE aki_outcome = 1))::DOUBLE / count(*) AS aki_rate
FROM features GROUP BY gender, admission_type
""")

COMORBIDITY_PREVALENCE_SQL = _q(FEATURE_TABLE_CTES + "lf AS (" + _long(
    [n for n, _ in _FLAGS], "aki_outcome, ") + "),", """
SELECT feature AS flag, count(*) FILTER (WHERE value = 1) AS n_with,
       (count(*) FILTER (WHERE value = 1))::DOUBLE / count(*) AS share_all,
       CASE WHEN count(*) FILTER (WHERE aki_outcome = 1) > 0 THEN
         (count(*) FILTER (WHERE value = 1 AND aki_outcome = 1))::DOUBLE / count(*) FILTER (WHERE aki_outcome = 1) END AS share_aki,
       CASE WHEN count(*) FILTER (WHERE aki_outcome = 0) > 0 THEN
         (count(*) FILTER (WHERE value = 1 AND aki_outcome = 0))::DOUBLE / count(*) FILTER (WHERE aki_outcome = 0) END AS share_no_aki
FROM lf GROUP BY feature
""")

FEATURE_SUMMARY_BY_OUTCOME_SQL = _q(FEATURE_TABLE_CTES + "lf AS (" + _long(
    _NUMERIC, "aki_outcome, ") + "),", """
SELECT feature, aki_outcome, count(value) AS n_present, count(*) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, max(value) AS max
FROM lf GROUP BY feature, aki_outcome
""")

FEATURE_MISSING_RATES_SQL = _q(FEATURE_TABLE_CTES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) - count({c}) AS n_missing, "
    f"(count(*) - count({c}))::DOUBLE / count(*) AS missing_rate FROM features"
    for c in _CANDIDATES))

EXPORT_FEATURE_CSV_SQL = _q(FEATURE_TABLE_CTES, "SELECT * FROM features")

ENCODE_CATEGORICALS_SQL = _q(FEATURE_TABLE_CTES, """
SELECT stay_id,
""" + ",\n".join(
    f"  CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan') COLLATE \"binary\") - 1 AS INTEGER) AS {c}_code"
    for c in ["gender", "race", "insurance", "admission_type"]) + "\nFROM features")

_CODED = FEATURE_TABLE_CTES + "coded AS (SELECT * REPLACE (" + ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({c}, 'nan') COLLATE \"binary\") - 1 AS {c}"
    for c in ["gender", "race", "insurance", "admission_type"]) + ") FROM features),"

DROP_SPARSE_FEATURES_SQL = _q(_CODED, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, (count(*) - count({c}))::DOUBLE / count(*) AS missing_rate, "
    f"(count(*) - count({c}))::DOUBLE / count(*) > 0.2 AS dropped FROM coded"
    for c in _CANDIDATES))

STANDARDIZE_FEATURES_SQL = _q(FEATURE_TABLE_CTES + "lf AS (" + _long(_NUMERIC, "stay_id, ") + """),
st AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS s FROM lf GROUP BY feature),""", """
SELECT lf.stay_id, lf.feature,
       CASE WHEN lf.value IS NULL THEN NULL WHEN st.s = 0 THEN 0.0 ELSE (lf.value - st.m) / st.s END AS z
FROM lf JOIN st ON lf.feature = st.feature
""")

# Split: per class, the first test-size stays in md5("42:<stay_id>") order go
# to test; sizes follow the floor-and-largest-remainder rule on the train side.
_SPLIT = FEATURE_TABLE_CTES + """
cls AS (SELECT aki_outcome AS c, count(*) AS nc FROM features GROUP BY aki_outcome),
tot AS (SELECT sum(nc) AS n, CAST(ceil(0.3 * sum(nc)) AS BIGINT) AS n_test FROM cls),
fl AS (SELECT c, nc, (n - n_test) * nc / n AS ex, floor((n - n_test) * nc / n) AS fl_train,
              n - n_test AS n_train FROM cls, tot),
extra AS (SELECT c, CASE WHEN row_number() OVER (ORDER BY ex - fl_train DESC, c)
                             <= (SELECT max(n_train) - sum(fl_train) FROM fl) THEN 1 ELSE 0 END AS add1
          FROM fl),
sizes AS (SELECT fl.c, fl.nc - (fl.fl_train + extra.add1) AS test_c
          FROM fl JOIN extra ON fl.c = extra.c),
pos AS (SELECT stay_id, aki_outcome,
               row_number() OVER (PARTITION BY aki_outcome ORDER BY md5('42:' || stay_id), stay_id) - 1 AS p
        FROM features),
split AS (SELECT pos.stay_id, pos.aki_outcome,
                 CASE WHEN pos.p < sizes.test_c THEN 'test' ELSE 'train' END AS part
          FROM pos JOIN sizes ON pos.aki_outcome = sizes.c),
"""

STRATIFIED_SPLIT_SQL = _q(_SPLIT, "SELECT stay_id, aki_outcome, part FROM split")

STRATIFIED_FOLDS_SQL = _q(_SPLIT + """
tr AS (SELECT * FROM split WHERE part = 'train'),
starts AS (SELECT aki_outcome, coalesce(sum(count(*)) OVER (ORDER BY aki_outcome
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
           FROM tr GROUP BY aki_outcome),
fp AS (SELECT stay_id, aki_outcome,
              row_number() OVER (PARTITION BY aki_outcome ORDER BY md5('42:folds:' || stay_id), stay_id) - 1 AS p
       FROM tr),""", """
SELECT fp.stay_id, fp.aki_outcome, CAST((starts.s + fp.p) % 5 AS INTEGER) AS fold
FROM fp JOIN starts ON fp.aki_outcome = starts.aki_outcome
""")

DATASET_SHAPE_SQL = _q(_SPLIT + _CODED.replace(FEATURE_TABLE_CTES, "") + """
kept AS (SELECT count(*) AS k FROM (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS f, (count(*) - count({c}))::DOUBLE / count(*) AS r FROM coded"
    for c in _CANDIDATES) + """) WHERE r <= 0.2),""", """
SELECT part, count(*) AS n_rows, count(*) FILTER (WHERE aki_outcome = 1) AS n_positive,
       count(*) FILTER (WHERE aki_outcome = 0) AS n_negative, CAST((SELECT k FROM kept) AS INTEGER) AS n_features
FROM (SELECT 'all' AS part, aki_outcome FROM split UNION ALL SELECT part, aki_outcome FROM split)
GROUP BY part
""")

COHORT_CHARACTERISTICS_SQL = _q(FEATURE_TABLE_CTES + """
lv AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {c} AS value, aki_outcome FROM features"
    for c in ["gender", "race", "insurance", "admission_type"]) + """),
tot AS (SELECT count(*) FILTER (WHERE aki_outcome = 1) AS t1,
               count(*) FILTER (WHERE aki_outcome = 0) AS t0 FROM features),""", """
SELECT attribute, value, count(*) AS n_all,
       count(*) FILTER (WHERE aki_outcome = 1) AS n_aki,
       count(*) FILTER (WHERE aki_outcome = 0) AS n_no_aki,
       CASE WHEN max(t1) > 0 THEN (count(*) FILTER (WHERE aki_outcome = 1))::DOUBLE / max(t1) END AS share_aki,
       CASE WHEN max(t0) > 0 THEN (count(*) FILTER (WHERE aki_outcome = 0))::DOUBLE / max(t0) END AS share_no_aki
FROM lv, tot GROUP BY attribute, value
""")
