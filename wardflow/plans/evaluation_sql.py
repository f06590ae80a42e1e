"""Reference SQL (DuckDB) for the evaluation jobs over ``model_scores``;
AUC is written as an explicit pair count, independent of the rank form."""

CONFUSION_COUNTS_SQL = """
SELECT model,
       count(*) FILTER (WHERE predicted = 0 AND outcome = 0) AS tn,
       count(*) FILTER (WHERE predicted = 1 AND outcome = 0) AS fp,
       count(*) FILTER (WHERE predicted = 0 AND outcome = 1) AS fn,
       count(*) FILTER (WHERE predicted = 1 AND outcome = 1) AS tp
FROM model_scores GROUP BY model
"""

_RATIOS = """
SELECT model,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS specificity,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS ppv,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS npv,
  CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + tn + fn) END AS accuracy
FROM cc
"""

CLASSIFICATION_METRICS_SQL = "WITH cc AS (" + CONFUSION_COUNTS_SQL + ")" + _RATIOS

ROC_AUC_SQL = """
WITH pos AS (SELECT model, score FROM model_scores WHERE outcome = 1),
     neg AS (SELECT model, score FROM model_scores WHERE outcome = 0),
     pn AS (SELECT model, count(*) FILTER (WHERE outcome = 1) AS p,
                   count(*) FILTER (WHERE outcome = 0) AS n FROM model_scores GROUP BY model),
     pairs AS (SELECT p.model,
                      sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
               FROM pos p JOIN neg n ON p.model = n.model GROUP BY p.model)
SELECT pn.model, pn.p AS n_positive, pn.n AS n_negative,
       CASE WHEN pn.p = 0 OR pn.n = 0 THEN NULL ELSE pairs.w::DOUBLE / (pn.p * pn.n) END AS auc
FROM pn LEFT JOIN pairs ON pn.model = pairs.model
"""

ROC_CURVE_POINTS_SQL = """
WITH h AS (SELECT model, score, count(*) FILTER (WHERE outcome = 1) AS pos,
                  count(*) FILTER (WHERE outcome = 0) AS neg
           FROM model_scores GROUP BY model, score),
     c AS (SELECT model, score,
                  sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
                  sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
                  sum(pos) OVER (PARTITION BY model) AS p,
                  sum(neg) OVER (PARTITION BY model) AS n
           FROM h),
     d AS (SELECT *, lag(tp) OVER w AS ptp, lead(tp) OVER w AS ntp,
                  lag(fp) OVER w AS pfp, lead(fp) OVER w AS nfp
           FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
     kept AS (SELECT model, score AS threshold, tp, fp, p, n FROM d
              WHERE pfp IS NULL OR nfp IS NULL OR NOT (fp - pfp = nfp - fp AND tp - ptp = ntp - tp)
              UNION ALL
              SELECT model, 'Infinity'::DOUBLE, 0, 0, sum(pos), sum(neg) FROM h GROUP BY model)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY threshold DESC) - 1 AS INTEGER) AS point_no,
       threshold,
       CASE WHEN p > 0 AND n > 0 THEN fp::DOUBLE / n END AS fpr,
       CASE WHEN p > 0 AND n > 0 THEN tp::DOUBLE / p END AS tpr
FROM kept
"""

LEADERBOARD_FROM_SCORES_SQL = ("WITH cc AS (" + CONFUSION_COUNTS_SQL + "), r AS (" + _RATIOS
                               + "), a AS (" + ROC_AUC_SQL + """)
SELECT r.model, sensitivity, specificity, ppv, npv, accuracy, a.auc
FROM r JOIN a ON r.model = a.model ORDER BY a.auc DESC, r.model
""")

CALIBRATION_BINS_SQL = """
WITH b AS (SELECT model, CAST(least(floor(least(greatest(score, 0.0), 1.0) * 10), 9) AS INTEGER) AS bin,
                  score, outcome FROM model_scores)
SELECT model, bin, bin / 10.0::DOUBLE AS bin_lo, (bin + 1) / 10.0::DOUBLE AS bin_hi,
       count(*) AS n_rows, avg(score) AS mean_score, avg(outcome::DOUBLE) AS observed_rate
FROM b GROUP BY model, bin
"""
