"""Reference SQL (DuckDB) for urine output, stages, hourly series, item coverage and rank
statistics, written with correlated subqueries and pair counts instead of windows and ranks."""

from wardflow.plans.cohort_sql import _COHORT, _SCORED, FEATURE_TABLE_CTES, _q
from wardflow.plans.reports_sql import _NUMERIC, _long

_URINE = """
oe AS (SELECT DISTINCT c.intime, e.* FROM cohort c JOIN outputevents e ON e.stay_id = c.stay_id
       WHERE e.value IS NOT NULL AND e.charttime BETWEEN c.intime AND c.intime + INTERVAL 7 DAY),
wt AS (SELECT c.stay_id, (SELECT w.weight_kg FROM weightevents w WHERE w.stay_id = c.stay_id AND w.weight_kg > 0
                          ORDER BY w.charttime, w.weight_kg LIMIT 1) AS weight_kg FROM cohort c),
rates AS (
  SELECT t.stay_id, t.charttime, h.h,
         (SELECT sum(e.value) FROM oe e WHERE e.stay_id = t.stay_id AND e.charttime <= t.charttime
            AND e.charttime > t.charttime - h.h * INTERVAL 1 HOUR) / (wt.weight_kg * h.h) AS rate
  FROM (SELECT DISTINCT stay_id, intime, charttime FROM oe) t JOIN wt ON wt.stay_id = t.stay_id
  JOIN (SELECT unnest([6, 12, 24]) AS h) h ON t.charttime >= t.intime + h.h * INTERVAL 1 HOUR),
"""

URINE_OUTPUT_RULE_SQL = _q(_SCORED + _URINE, """
SELECT c.stay_id, wt.weight_kg, min(r.rate) AS lowest_rate,
       min(r.charttime) FILTER (WHERE r.rate < 0.5::DOUBLE) AS urine_onset_time,
       CAST(count(*) FILTER (WHERE r.rate < 0.5::DOUBLE) > 0 AS INTEGER) AS urine_outcome, c.aki_outcome
FROM labelled c JOIN wt ON wt.stay_id = c.stay_id LEFT JOIN rates r ON r.stay_id = c.stay_id AND r.h = 6
GROUP BY c.stay_id, wt.weight_kg, c.aki_outcome
""")

KIDNEY_INJURY_STAGES_SQL = _q(_SCORED + _URINE, """
SELECT *, greatest(creatinine_stage, urine_stage) AS stage FROM (
  SELECT c.stay_id,
    CAST(coalesce((SELECT max(CASE WHEN ratio >= 3 THEN 3 WHEN greatest(rise_fired, ratio_fired) = 1 AND valuenum >= 4 THEN 3
                                   WHEN ratio >= 2 THEN 2 WHEN greatest(rise_fired, ratio_fired) = 1 THEN 1 ELSE 0 END)
                   FROM fires f WHERE f.stay_id = c.stay_id), 0) AS INTEGER) AS creatinine_stage,
    CAST(coalesce((SELECT max(CASE WHEN h = 24 AND rate < 0.3::DOUBLE THEN 3 WHEN h = 12 AND rate = 0 THEN 3
                                   WHEN h = 12 AND rate < 0.5::DOUBLE THEN 2 WHEN h = 6 AND rate < 0.5::DOUBLE THEN 1 ELSE 0 END)
                   FROM rates r WHERE r.stay_id = c.stay_id), 0) AS INTEGER) AS urine_stage
  FROM cohort c)
""")

_VITAL_ITEMS = {"heart_rate": 220045, "sbp": 220179, "dbp": 220180, "mbp": 220181, "resp_rate": 220210, "temperature": 223761, "spo2": 220277}

HOURLY_VITAL_SERIES_SQL = _q(_COHORT + """
ce AS (SELECT DISTINCT c.intime, e.* FROM cohort c JOIN chartevents e ON e.stay_id = c.stay_id WHERE e.valuenum IS NOT NULL AND e.charttime >= c.intime),
own AS (SELECT stay_id, CAST(floor((epoch_us(charttime) - epoch_us(intime)) / 3600000000) AS INTEGER) AS hour,
""" + ", ".join(f"avg(valuenum) FILTER (WHERE itemid = {i}) AS {n}" for n, i in _VITAL_ITEMS.items()) + """
        FROM ce GROUP BY ALL),
grid AS (SELECT stay_id, intime, outtime, CAST(unnest(range(0, 100000)) AS INTEGER) AS hour FROM cohort),
hours AS (SELECT stay_id, hour, intime + hour * INTERVAL 1 HOUR AS hour_start FROM grid WHERE intime + hour * INTERVAL 1 HOUR < outtime),
""", "SELECT h.stay_id, h.hour, h.hour_start, CAST(" + " + ".join(f"CAST(o.{n} IS NOT NULL AS INTEGER)" for n in _VITAL_ITEMS) + """ AS INTEGER) AS n_measured,
""" + ", ".join(f"last_value(o.{n} IGNORE NULLS) OVER (PARTITION BY h.stay_id ORDER BY h.hour) AS {n}" for n in _VITAL_ITEMS) + """
FROM hours h LEFT JOIN own o ON o.stay_id = h.stay_id AND o.hour = h.hour
""")

ITEM_COVERAGE_SQL = _q(_COHORT + """
seen AS (
  SELECT 'labevents' AS linksto, e.itemid, c.stay_id, c.intime, e.charttime FROM cohort c JOIN labevents e ON e.subject_id = c.subject_id WHERE e.valuenum IS NOT NULL
  UNION ALL SELECT 'chartevents', e.itemid, c.stay_id, c.intime, e.charttime FROM cohort c JOIN chartevents e ON e.stay_id = c.stay_id WHERE e.valuenum IS NOT NULL
  UNION ALL SELECT 'outputevents', e.itemid, c.stay_id, c.intime, e.charttime FROM cohort c JOIN outputevents e ON e.stay_id = c.stay_id WHERE e.value IS NOT NULL),
counted AS (
  SELECT d.itemid, d.label, d.linksto, count(DISTINCT s.stay_id) AS n_stays, (SELECT count(*) FROM cohort) AS n
  FROM d_items d LEFT JOIN seen s ON s.itemid = d.itemid AND s.linksto = d.linksto AND s.charttime BETWEEN s.intime AND s.intime + INTERVAL 24 HOUR
  GROUP BY d.itemid, d.label, d.linksto),
""", """
SELECT itemid, label, linksto, n_stays, n_stays::DOUBLE / n AS coverage, (n - n_stays)::DOUBLE / n <= 0.2::DOUBLE AS keep FROM counted
""")

COHORT_TABLE_ONE_NUMERIC_SQL = _q(FEATURE_TABLE_CTES + "lf AS (" + _long(_NUMERIC, "aki_outcome, ") + """),
v AS (SELECT feature, aki_outcome AS y, round(value, 9) AS value FROM lf WHERE value IS NOT NULL),
pairs AS (SELECT a.feature, sum(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END)::DOUBLE AS u
          FROM v a JOIN v b ON a.feature = b.feature AND a.y = 1 AND b.y = 0 GROUP BY a.feature),
ties AS (SELECT feature, sum(t * t * t - t)::DOUBLE AS t FROM (SELECT feature, value, count(*)::DOUBLE AS t FROM v GROUP BY ALL) GROUP BY feature),
one AS (SELECT f.feature,
""" + ", ".join(f"count(v.value) FILTER (WHERE y = {y}) AS n_{y}, " + ", ".join(
    f"quantile_cont(v.value, {p}) FILTER (WHERE y = {y}) AS {q}_{y}" for q, p in (("median", 0.5), ("q1", 0.25), ("q3", 0.75))) for y in (0, 1)) + """
        FROM (SELECT DISTINCT feature FROM lf) f LEFT JOIN v ON v.feature = f.feature GROUP BY f.feature),
""", """
SELECT o.*, p.u, CASE WHEN (n_0 + n_1)::DOUBLE ** 3 - (n_0 + n_1) > t.t THEN
    (p.u - n_0 * n_1 / 2.0::DOUBLE) / sqrt(n_0 * n_1 * ((n_0 + n_1)::DOUBLE ** 3 - (n_0 + n_1) - t.t) / (12.0::DOUBLE * (n_0 + n_1) * (n_0 + n_1 - 1))) END AS z
FROM one o LEFT JOIN pairs p ON p.feature = o.feature LEFT JOIN ties t ON t.feature = o.feature
""")

_PLACED = """
WITH m AS (SELECT a.model AS model_a, b.model AS model_b, a.stay_id, a.outcome, a.score AS sa, b.score AS sb
           FROM model_scores a JOIN model_scores b ON a.stay_id = b.stay_id AND a.model < b.model),
pl AS (SELECT x.model_a, x.model_b, x.stay_id, x.outcome,
              avg(CASE WHEN x.sa = o.sa THEN 0.5 WHEN (x.sa > o.sa) = (x.outcome = 1) THEN 1.0 ELSE 0.0 END::DOUBLE) AS pa,
              avg(CASE WHEN x.sb = o.sb THEN 0.5 WHEN (x.sb > o.sb) = (x.outcome = 1) THEN 1.0 ELSE 0.0 END::DOUBLE) AS pb
       FROM m x LEFT JOIN m o ON o.model_a = x.model_a AND o.model_b = x.model_b AND o.outcome = 1 - x.outcome GROUP BY ALL)
"""

AUC_DIFFERENCE_TESTS_SQL = _PLACED + """
SELECT *, CASE WHEN se > 1e-12 THEN difference / se END AS z FROM (
  SELECT model_a, model_b, avg(pa) FILTER (WHERE outcome = 1) AS auc_a, avg(pb) FILTER (WHERE outcome = 1) AS auc_b,
         avg(pa - pb) FILTER (WHERE outcome = 1) AS difference,
         sqrt(var_samp(pa - pb) FILTER (WHERE outcome = 1) / count(*) FILTER (WHERE outcome = 1)
              + var_samp(pa - pb) FILTER (WHERE outcome = 0) / count(*) FILTER (WHERE outcome = 0)) AS se
  FROM pl GROUP BY model_a, model_b)
"""

ROC_AUC_BY_GROUP_SQL = """
WITH known AS (SELECT s.*, p.gender, a.admission_type FROM model_scores s LEFT JOIN icustays i ON i.stay_id = s.stay_id
               LEFT JOIN patients p ON p.subject_id = i.subject_id LEFT JOIN admissions a ON a.hadm_id = i.hadm_id),
g AS (SELECT model, 'gender' AS attribute, gender AS group_value, score, outcome FROM known
      UNION ALL SELECT model, 'admission_type', admission_type, score, outcome FROM known)
SELECT x.model, x.attribute, x.group_value, count(*) FILTER (WHERE outcome = 1) AS n_positive, count(*) FILTER (WHERE outcome = 0) AS n_negative,
       (SELECT avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END::DOUBLE) FROM g p JOIN g n
          ON p.model = n.model AND p.attribute = n.attribute AND p.group_value IS NOT DISTINCT FROM n.group_value AND p.outcome = 1 AND n.outcome = 0
        WHERE p.model = x.model AND p.attribute = x.attribute AND p.group_value IS NOT DISTINCT FROM x.group_value) AS auc
FROM g x GROUP BY x.model, x.attribute, x.group_value
"""
