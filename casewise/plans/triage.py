"""Triage jobs over logged priority-model scores: evaluation per model, exemplars,
thresholds and rule-assisted decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.dates import VALID_YEARS, parse_dayfirst
from casewise.operators import decide, drift, evaluate, features
from casewise.sources.tables import read_table

#: Columns of the priority features that name a case or its time, or weigh it.
NOT_COMPARED = {"id", "year", "mes_consulta", "peso", "month"}


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "triage_predictions")


def confusion_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(evaluate.with_prediction(predictions(spark, tables_dir)))


def binary_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.binary_metrics(evaluate.with_prediction(predictions(spark, tables_dir)))


def classification_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.classification_report(
        evaluate.with_prediction(predictions(spark, tables_dir)))


def roc_points_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.roc_curve(predictions(spark, tables_dir))


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.roc_auc(predictions(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir)
    return evaluate.leaderboard(evaluate.binary_metrics(evaluate.with_prediction(preds)),
                                evaluate.roc_auc(preds))


def exemplar_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decide.exemplar_cases(predictions(spark, tables_dir))


def midpoint_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir)
    return decide.midpoint_threshold(preds, decide.exemplar_cases(preds))


def _decisions(spark: SparkSession, tables_dir: str, base) -> DataFrame:
    preds = predictions(spark, tables_dir)
    flags = decide.case_flags(read_table(spark, tables_dir, "case_reports"),
                              read_table(spark, tables_dir, "intake_batches"))
    if base is None:
        base = decide.midpoint_threshold(preds, decide.exemplar_cases(preds))
    return decide.decide(preds, flags, base)


def triage_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority decision per logged score, with each model's midpoint base threshold."""
    return _decisions(spark, tables_dir, None).select(*decide.DECISION_COLUMNS)


def decisions_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decisions(spark, tables_dir, None)
    return d.groupBy("modelo", "reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("final")).alias("n_final"),
        F.count_if(F.col("raw")).alias("n_raw"),
        F.count_if(F.col("y") == 1).alias("n_y1"))


def triage_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of consultation, how far each priority feature differs from the year before: a
    sign that the models need fitting anew."""
    month = F.trunc(parse_dayfirst("fec_con"), "month").alias("month")
    rows = features.triage_features(read_table(spark, tables_dir, "case_reports"), [month])
    return drift.monthly_drift(rows.filter(F.year("month").between(*VALID_YEARS)), "month",
                               [c for c in rows.columns if c not in NOT_COMPARED])


# DuckDB statements stating the same results over the source tables.
_SCORED = """(SELECT modelo, y AS actual, CASE WHEN prob_1 > 0.5 THEN 1 ELSE 0 END AS predicted
   FROM triage_predictions WHERE prob_1 IS NOT NULL)"""
CONFUSION_BY_MODEL_SQL = f"""
WITH m AS (SELECT DISTINCT modelo FROM {_SCORED}),
cells AS (SELECT modelo, a.actual, p.predicted FROM m,
          (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.modelo, c.actual, c.predicted, CAST(count(s.modelo) AS BIGINT) AS n
FROM cells c LEFT JOIN {_SCORED} s
  ON s.modelo = c.modelo AND s.actual = c.actual AND s.predicted = c.predicted
GROUP BY c.modelo, c.actual, c.predicted"""
BINARY_METRICS_BY_MODEL_SQL = f"""
WITH c AS (SELECT modelo, count(*) AS n,
                  count_if(actual = 1 AND predicted = 1) AS tp,
                  count_if(actual = 0 AND predicted = 1) AS fp,
                  count_if(actual = 1 AND predicted = 0) AS fn,
                  count_if(actual = 0 AND predicted = 0) AS tn
           FROM {_SCORED} GROUP BY modelo)
SELECT modelo, CAST(n AS BIGINT) AS n,
       coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0.0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c"""
ROC_AUC_BY_MODEL_SQL = """
WITH s AS (SELECT modelo, prob_1, y FROM triage_predictions WHERE prob_1 IS NOT NULL),
pos AS (SELECT modelo, prob_1 FROM s WHERE y = 1),
neg AS (SELECT modelo, prob_1 FROM s WHERE y = 0),
t AS (SELECT modelo, count_if(y = 1) AS n_pos, count_if(y = 0) AS n_neg FROM s GROUP BY modelo),
w AS (SELECT p.modelo, sum(CASE WHEN p.prob_1 > n.prob_1 THEN 1.0
                               WHEN p.prob_1 = n.prob_1 THEN 0.5 ELSE 0.0 END) AS wins
      FROM pos p JOIN neg n ON p.modelo = n.modelo GROUP BY p.modelo)
SELECT t.modelo, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN coalesce(wins, 0) / (n_pos * n_neg) END AS auc
FROM t LEFT JOIN w ON t.modelo = w.modelo"""
EXEMPLAR_CASES_SQL = """
WITH r AS (SELECT modelo, pred_id, case_id, prob_1,
                  row_number() OVER (PARTITION BY modelo ORDER BY prob_1, pred_id) - 1 AS pos,
                  count(*) OVER (PARTITION BY modelo) AS n
           FROM triage_predictions WHERE prob_1 IS NOT NULL),
k AS (SELECT 'Bajo' AS caso, 0 AS which UNION ALL SELECT 'Medio', 1 UNION ALL SELECT 'Alto', 2)
SELECT r.modelo, k.caso, r.pred_id, r.case_id, 1 - r.prob_1 AS prob_0, r.prob_1
FROM r JOIN k ON r.pos = CASE k.which WHEN 0 THEN 0 WHEN 1 THEN r.n // 2 ELSE r.n - 1 END"""
MIDPOINT_THRESHOLD_SQL = f"""
WITH e AS ({EXEMPLAR_CASES_SQL}),
m AS (SELECT DISTINCT modelo FROM triage_predictions),
t AS (SELECT modelo, (max(CASE WHEN caso = 'Medio' THEN prob_1 END)
                      + max(CASE WHEN caso = 'Alto' THEN prob_1 END)) / 2 AS t
      FROM e GROUP BY modelo)
SELECT m.modelo, coalesce(t.t, 0.5) AS threshold FROM m LEFT JOIN t ON m.modelo = t.modelo"""
