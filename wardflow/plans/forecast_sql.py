"""Reference SQL (DuckDB) for kidney injury by diagnosis and for the landmark table, written
with correlated subqueries for each stay or landmark instead of joins to windows."""

from wardflow.plans.cohort_sql import _CODES, _CREAT, _LAB_ITEMS, _SCORED, _q
from wardflow.plans.monitoring_sql import _VITAL_ITEMS

AKI_BY_DIAGNOSIS_SQL = _q(_CODES + _CREAT + """
el AS (
  SELECT DISTINCT d.icd_version, upper(d.icd_code[1:3]) AS category, i.subject_id, i.stay_id, i.intime
  FROM icustays i JOIN patients p ON i.subject_id = p.subject_id JOIN diagnoses_icd d ON d.hadm_id = i.hadm_id
  WHERE i.subject_id NOT IN (SELECT subject_id FROM exc) AND d.icd_version IS NOT NULL AND d.icd_code IS NOT NULL
    AND year(i.intime) - p.anchor_year + p.anchor_age >= 18 AND epoch_us(i.outtime) - epoch_us(i.intime) >= 24 * 3600000000),
member AS (SELECT * FROM el QUALIFY row_number() OVER (PARTITION BY icd_version, category, subject_id ORDER BY intime, stay_id) = 1),
stays AS (SELECT DISTINCT subject_id, stay_id, intime FROM member),
base AS (SELECT s.*, (SELECT min(l.valuenum) FROM creat l WHERE l.subject_id = s.subject_id
                        AND l.charttime BETWEEN s.intime - INTERVAL 7 DAY AND s.intime + INTERVAL 24 HOUR) AS baseline_scr FROM stays s),
meas AS (SELECT b.stay_id, b.baseline_scr, l.charttime, l.valuenum FROM base b JOIN creat l ON l.subject_id = b.subject_id
         WHERE l.charttime BETWEEN b.intime AND b.intime + INTERVAL 7 DAY),
injured AS (
  SELECT stay_id FROM meas WHERE valuenum / baseline_scr >= 1.5::DOUBLE
  UNION SELECT a.stay_id FROM meas a JOIN meas b ON a.stay_id = b.stay_id
  WHERE b.charttime BETWEEN a.charttime - INTERVAL 48 HOUR AND a.charttime AND a.valuenum - b.valuenum >= 0.3::DOUBLE),
""", """
SELECT icd_version, category, count(*) AS n_stays, count(i.stay_id) AS n_aki, count(i.stay_id)::DOUBLE / count(*) AS aki_rate
FROM member m LEFT JOIN injured i ON i.stay_id = m.stay_id GROUP BY icd_version, category
""")

_DAY = "e.charttime BETWEEN t - INTERVAL 24 HOUR AND t AND coalesce(e.storetime, e.charttime) <= t"

LANDMARK_RISK_TABLE_SQL = _q(_SCORED + """
grid AS (SELECT c.*, h.hour, c.intime + h.hour * INTERVAL 1 HOUR AS t FROM cohort c, (SELECT unnest([24, 48, 72, 96, 120]) AS hour) h),
hit AS (SELECT stay_id, charttime FROM fires WHERE rise_fired = 1 OR ratio_fired = 1),
lm AS (SELECT * FROM grid g WHERE outtime > t AND NOT EXISTS (SELECT 1 FROM hit WHERE hit.stay_id = g.stay_id AND hit.charttime <= t)),
ce AS (SELECT DISTINCT lm.hour AS landmark, e.* FROM lm JOIN chartevents e ON e.stay_id = lm.stay_id WHERE """ + _DAY + """),
le AS (SELECT lm.stay_id, lm.hour AS landmark, e.itemid, e.valuenum FROM lm JOIN labevents e ON e.subject_id = lm.subject_id WHERE """ + _DAY + """),
oe AS (SELECT DISTINCT lm.hour AS landmark, e.* FROM lm JOIN outputevents e ON e.stay_id = lm.stay_id WHERE """ + _DAY + """),
v AS (SELECT stay_id, landmark, """ + ", ".join(f"avg(valuenum) FILTER (WHERE itemid = {i}) AS {n}_mean" for n, i in _VITAL_ITEMS.items()) + """ FROM ce GROUP BY ALL),
l AS (SELECT stay_id, landmark, """ + ", ".join(f"{agg}(valuenum) FILTER (WHERE itemid IN ({items})) AS {n}" for n, agg, items in _LAB_ITEMS) + """ FROM le GROUP BY ALL),
u AS (SELECT stay_id, landmark, sum(value) AS urineoutput_24hr FROM oe GROUP BY ALL),
""", """
SELECT lm.stay_id, CAST(lm.hour AS INTEGER) AS hour,
       CAST(EXISTS (SELECT 1 FROM hit WHERE hit.stay_id = lm.stay_id AND hit.charttime > t AND hit.charttime <= t + INTERVAL 48 HOUR) AS INTEGER) AS aki_next_48h,
       (SELECT min(e.valuenum) FROM creat e WHERE e.subject_id = lm.subject_id AND coalesce(e.storetime, e.charttime) <= t
          AND e.charttime BETWEEN lm.intime - INTERVAL 7 DAY AND lm.intime + INTERVAL 24 HOUR) AS baseline_known,
""" + ", ".join(f"v.{n}_mean" for n in _VITAL_ITEMS) + ", u.urineoutput_24hr, " + ", ".join(f"l.{n}" for n, _, _ in _LAB_ITEMS) + """
FROM lm LEFT JOIN v ON v.stay_id = lm.stay_id AND v.landmark = lm.hour
LEFT JOIN l ON l.stay_id = lm.stay_id AND l.landmark = lm.hour LEFT JOIN u ON u.stay_id = lm.stay_id AND u.landmark = lm.hour
""")
