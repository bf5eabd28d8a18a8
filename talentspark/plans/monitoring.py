"""Monitoring jobs over the prediction log: feedback, drift and live-model quality."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.functions.timeutil import utc_date
from talentspark.operators import assign, drift, evaluate, known_quality, logs, prepare
from talentspark.plans.prediction_log import append_scores, open_log, settle_outcomes
from talentspark.session import run_folder
from talentspark.sources.tables import read_table

WINDOW_START = datetime(2026, 5, 10, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 5, 11, tzinfo=timezone.utc)


def prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def validate_feedback(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Valid, deduplicated feedback; rejected messages are written with their missing fields."""
    feedback = read_table(spark, data_dir, "hire_feedback")
    rejected_dir = rejected_dir or run_folder(spark, "rejected_feedback")
    logs.rejected_feedback(feedback).write.mode("overwrite").parquet(rejected_dir)
    return logs.validate_feedback(feedback)


def valid_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.validate_feedback(read_table(spark, data_dir, "hire_feedback"))


def attached_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.attach_feedback(prediction_logs(spark, data_dir), valid_feedback(spark, data_dir))


def attach_feedback(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Set outcomes from feedback in the lasting log at ``log_dir`` and return it.

    Scores the log lacks are added first.  Only ``actual_outcome`` changes, only
    days with a change are written again, and a rerun with the same feedback
    writes nothing.  Without ``log_dir`` the run starts a log of its own.
    """
    log = open_log(spark, log_dir or run_folder(spark, "attached_log"))
    append_scores(log, prediction_logs(spark, data_dir))
    settle_outcomes(log, valid_feedback(spark, data_dir))
    return log.read().select(*logs.LOG_COLUMNS)


def unmatched_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.unmatched_feedback(prediction_logs(spark, data_dir), valid_feedback(spark, data_dir))


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.latest_prediction(prediction_logs(spark, data_dir))


def job_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.job_shortlists(logs.latest_prediction(prediction_logs(spark, data_dir)))


def assign_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to call for which job: up to five applicants per job, each for one job, nobody who was hired already."""
    hired = attached_log(spark, data_dir).filter("actual_outcome").select("codigo_profissional").distinct()
    latest = logs.latest_prediction(prediction_logs(spark, data_dir))
    return assign.assign_candidates(latest.join(hired, "codigo_profissional", "left_anti"))


def scan_log_window(spark: SparkSession, data_dir: str, start: datetime = WINDOW_START,
                    end: datetime = WINDOW_END) -> DataFrame:
    return logs.scan_log_window(prediction_logs(spark, data_dir), start, end).select(
        "id", "timestamp", "codigo_vaga", "codigo_profissional", "predicted_probability")


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.approx_distinct_applicants(prediction_logs(spark, data_dir))


def resolve_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.resolve_log_features(prediction_logs(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.category_shares(resolve_log_features(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.categorical_drift(resolve_log_features(spark, data_dir))


def keyword_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.keyword_drift(resolve_log_features(spark, data_dir))


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = drift.tick_totals(resolve_log_features(spark, data_dir))
    return drift.concept_drift(attached_log(spark, data_dir), totals)


def drift_report(spark: SparkSession, data_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """The drift report of every tick, written to the metrics table (one drift run per tick)."""
    metrics_dir = metrics_dir or run_folder(spark, "drift_metrics")
    report = drift.drift_report(resolve_log_features(spark, data_dir), attached_log(spark, data_dir))
    drift.write_drift_metrics(report, f"{metrics_dir}/metrics")
    stored = spark.read.parquet(f"{metrics_dir}/metrics")
    drift.drift_run_events(stored).write.mode("overwrite").parquet(f"{metrics_dir}/drift_runs")
    return stored.select(*drift.METRIC_COLUMNS)


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (attached_log(spark, data_dir).filter(F.col("actual_outcome").isNotNull())
            .select(F.col("predicted_probability").alias("score"),
                    F.col("actual_outcome").cast("int").alias("label")))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_report(labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(labelled_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.pr_curve(labelled_scores(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.pr_auc(labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the live model: per probability decile, mean score against the observed hire rate."""
    return evaluate.calibration(labelled_scores(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = attached_log(spark, data_dir).select(
        utc_date(F.col("timestamp")).alias("day"), F.col("predicted_probability").alias("score"),
        F.col("actual_outcome").cast("int").alias("label"))
    return evaluate.quality_by_group(scored, ["day"]).select(
        "day", "n_scored", "n_labelled", "precision", "recall", "f1", "accuracy")


def quality_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the live model's quality from the feedback received by its end."""
    return known_quality.quality_as_known(prediction_logs(spark, data_dir), valid_feedback(spark, data_dir))


def bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection rates, impact ratios and missed hires by applicants' disability and age."""
    return evaluate.group_selection(attached_log(spark, data_dir), prepare.flatten_applicants(
        read_table(spark, data_dir, "applicants")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables registered under their own names.
# Drift is computed per tick by plain range predicates on the rows, not by
# buckets, as an independent check of the bucketed plan.

VALID_FEEDBACK_SQL = """
SELECT DISTINCT feedback_id, feedback_ts, codigo_vaga, codigo_profissional, was_hired
FROM hire_feedback
WHERE codigo_vaga IS NOT NULL AND codigo_profissional IS NOT NULL AND was_hired IS NOT NULL
"""

FEEDBACK_TARGETS_SQL = f"""
WITH f AS ({VALID_FEEDBACK_SQL}),
c AS (SELECT f.feedback_id, l.id,
             row_number() OVER (PARTITION BY f.feedback_id ORDER BY l.timestamp DESC, l.id DESC) AS r
      FROM f JOIN prediction_logs l
        ON l.codigo_vaga = f.codigo_vaga AND l.codigo_profissional = f.codigo_profissional
       AND l.timestamp <= f.feedback_ts)
SELECT f.*, c.id AS target_id FROM f LEFT JOIN c ON c.feedback_id = f.feedback_id AND c.r = 1
"""

ATTACHED_LOG_SQL = f"""
WITH t AS ({FEEDBACK_TARGETS_SQL}),
u AS (SELECT target_id, was_hired,
             row_number() OVER (PARTITION BY target_id ORDER BY feedback_ts DESC, feedback_id DESC) AS r
      FROM t WHERE target_id IS NOT NULL)
SELECT l.id, l.timestamp, l.codigo_vaga, l.codigo_profissional, l.predicted_probability,
       CASE WHEN u.target_id IS NOT NULL THEN u.was_hired ELSE l.actual_outcome END AS actual_outcome
FROM prediction_logs l LEFT JOIN u ON u.target_id = l.id AND u.r = 1
"""

UNMATCHED_FEEDBACK_SQL = f"""
SELECT feedback_id, feedback_ts, codigo_vaga, codigo_profissional, was_hired
FROM ({FEEDBACK_TARGETS_SQL}) WHERE target_id IS NULL
"""

LATEST_PREDICTION_SQL = """
SELECT codigo_vaga, codigo_profissional, id, timestamp, predicted_probability, n_scores
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_vaga, codigo_profissional
                                   ORDER BY timestamp DESC, id DESC) AS r,
             count(*) OVER (PARTITION BY codigo_vaga, codigo_profissional) AS n_scores
      FROM prediction_logs) WHERE r = 1
"""

JOB_SHORTLISTS_SQL = f"""
SELECT codigo_vaga, CAST(rank AS INTEGER) AS rank, codigo_profissional, predicted_probability
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_vaga
                                   ORDER BY predicted_probability DESC, codigo_profissional) AS rank
      FROM ({LATEST_PREDICTION_SQL})) WHERE rank <= 5
"""

LOG_WINDOW_SQL = """
SELECT id, timestamp, codigo_vaga, codigo_profissional, predicted_probability FROM prediction_logs
WHERE timestamp >= TIMESTAMPTZ '2026-05-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-11 00:00:00+00'
"""

_PAYLOAD = "CASE WHEN json_valid({c}) AND json_type({c}) = 'OBJECT' THEN {c} ELSE '{{}}' END"


def _resolve(feature: str) -> str:
    key = "nivel profissional" if feature == "nivel_profissional" else feature
    keys = [("a", key), ("j", key)] + ([("j", feature)] if key != feature else [])
    whens = " ".join(f"WHEN json_exists({p}, '$.\"{k}\"') THEN coalesce(json_extract_string({p}, '$.\"{k}\"'), '')"
                     for p, k in keys)
    return f"CASE {whens} ELSE '' END AS \"{feature}\""


RESOLVED_LOG_FEATURES_SQL = f"""
WITH p AS (SELECT id, timestamp, predicted_probability,
                  {_PAYLOAD.format(c="input_features_applicant")} AS a,
                  {_PAYLOAD.format(c="input_features_job")} AS j FROM prediction_logs)
SELECT id, timestamp, predicted_probability,
       {", ".join(_resolve(f) for f in ["nivel_academico", "nivel_ingles", "nivel_espanhol", "local", "pais",
                                        "estado", "cidade", "regiao", "nivel_profissional"])},
       concat_ws(' ', coalesce(json_extract_string(a, '$.objetivo_profissional'), ''),
                 coalesce(json_extract_string(a, '$.historico_profissional_texto'), ''),
                 coalesce(json_extract_string(a, '$.cv_completo'), '')) AS applicant_text
FROM p
"""

_MONITORED = [("nivel_profissional", "nivel profissional"), ("nivel_academico", "nivel_academico"),
              ("nivel_ingles", "nivel_ingles"), ("nivel_espanhol", "nivel_espanhol"), ("local", "local"),
              ("pais", "pais"), ("estado", "estado"), ("cidade", "cidade"), ("regiao", "regiao")]
_LONG_FEATURES = " UNION ALL ".join(
    f"SELECT id, ts, '{name}' AS feature, \"{col}\" AS value FROM r" for col, name in _MONITORED)
_BUCKET = "make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000)"

CATEGORY_SHARES_SQL = f"""
WITH r AS (SELECT *, {_BUCKET} AS ts FROM ({RESOLVED_LOG_FEATURES_SQL})),
l AS ({_LONG_FEATURES})
SELECT ts AS bucket_start, feature, value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY ts, feature) AS share
FROM l GROUP BY ts, feature, value
"""

_TICKS_SQL = f"""
r AS (SELECT *, make_timestamp(epoch_us(timestamp)) AS ts FROM ({RESOLVED_LOG_FEATURES_SQL})),
ticks AS (SELECT DISTINCT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000)
                          + k * INTERVAL 5 MINUTE AS t
          FROM r, (VALUES (1), (2), (3)) v(k)),
tr AS (SELECT t, r.*, r.ts >= t - INTERVAL 5 MINUTE AS is_recent
       FROM ticks JOIN r ON r.ts >= t - INTERVAL 15 MINUTE AND r.ts < t),
periods AS (SELECT t, count(*) FILTER (WHERE is_recent) AS n_recent, count(*) FILTER (WHERE NOT is_recent) AS n_base
            FROM tr GROUP BY t HAVING n_recent > 0 AND n_base > 0)
"""

CATEGORICAL_DRIFT_SQL = f"""
WITH {_TICKS_SQL},
l AS ({" UNION ALL ".join(f"SELECT t, is_recent, '{name}' AS feature, \"{col}\" AS value FROM tr" for col, name in _MONITORED)}),
c AS (SELECT t, feature, value, count(*) FILTER (WHERE is_recent) AS rn, count(*) FILTER (WHERE NOT is_recent) AS bn
      FROM l GROUP BY ALL),
m AS (SELECT *, row_number() OVER (PARTITION BY t, feature ORDER BY bn DESC, value) AS o FROM c WHERE bn > 0)
SELECT m.t AS window_end, 'data_drift_' || m.feature AS metric_name, m.feature AS feature_name,
       abs(m.rn / p.n_recent - m.bn / p.n_base) AS metric_value
FROM m JOIN periods p ON p.t = m.t WHERE m.o = 1
"""

KEYWORD_DRIFT_SQL = f"""
WITH {_TICKS_SQL},
k AS (SELECT t, count(*) FILTER (WHERE is_recent AND contains(lower(applicant_text), 'python')) AS kr,
             count(*) FILTER (WHERE NOT is_recent AND contains(lower(applicant_text), 'python')) AS kb
      FROM tr GROUP BY t)
SELECT p.t AS window_end, 'data_drift_skill_python' AS metric_name, 'skill_python' AS feature_name,
       abs(k.kr / p.n_recent - k.kb / p.n_base) AS metric_value
FROM periods p JOIN k ON k.t = p.t
"""

CONCEPT_DRIFT_SQL = f"""
WITH {_TICKS_SQL},
a AS (SELECT id, actual_outcome, predicted_probability >= 0.7 AS pred FROM ({ATTACHED_LOG_SQL})),
q AS (SELECT tr.t, count(*) FILTER (WHERE pred AND actual_outcome) AS tp,
             count(*) FILTER (WHERE pred AND NOT actual_outcome) AS fp,
             count(*) FILTER (WHERE NOT pred AND actual_outcome) AS fn,
             count(*) FILTER (WHERE NOT pred AND NOT actual_outcome) AS tn
      FROM tr JOIN a ON a.id = tr.id WHERE tr.is_recent AND a.actual_outcome IS NOT NULL GROUP BY tr.t),
g AS (SELECT q.*, 2.0 * tp / (2 * tp + fp + fn) AS f1 FROM q JOIN periods p ON p.t = q.t
      WHERE tp + fn > 0 AND fp + tn > 0 AND tp + fp > 0)
SELECT t AS window_end, 'model_f1_score' AS metric_name, CAST(NULL AS VARCHAR) AS feature_name, f1 AS metric_value FROM g
UNION ALL SELECT t, 'model_accuracy_score', NULL, 1.0 * (tp + tn) / (tp + fp + fn + tn) FROM g
UNION ALL SELECT t, 'model_precision_score', NULL, 1.0 * tp / (tp + fp) FROM g
UNION ALL SELECT t, 'model_recall_score', NULL, 1.0 * tp / (tp + fn) FROM g
UNION ALL SELECT t, 'concept_drift_f1_drop', NULL, 0.47 - f1 FROM g
"""

DRIFT_REPORT_SQL = f"""
SELECT * FROM ({CATEGORICAL_DRIFT_SQL}) UNION ALL SELECT * FROM ({KEYWORD_DRIFT_SQL})
UNION ALL SELECT * FROM ({CONCEPT_DRIFT_SQL})
"""

LABELLED_SCORES_SQL = f"""
SELECT predicted_probability AS score, CAST(actual_outcome AS INTEGER) AS label
FROM ({ATTACHED_LOG_SQL}) WHERE actual_outcome IS NOT NULL
"""

# Every day from scratch, with the messages and scores before its end.
QUALITY_AS_KNOWN_SQL = f"""
WITH f AS ({VALID_FEEDBACK_SQL}),
l AS (SELECT *, predicted_probability >= 0.7 AS pred FROM prediction_logs),
days AS (SELECT DISTINCT date_trunc('day', t) + INTERVAL 1 DAY AS as_of
         FROM (SELECT timestamp AS t FROM l UNION ALL SELECT feedback_ts FROM f)),
targets AS (SELECT f.feedback_id, f.feedback_ts, f.was_hired, arg_max(l.id, (l.timestamp, l.id)) AS id
            FROM f JOIN l ON l.codigo_vaga = f.codigo_vaga AND l.codigo_profissional = f.codigo_profissional
                         AND l.timestamp <= f.feedback_ts GROUP BY ALL),
told AS (SELECT as_of, id, arg_max(was_hired, (feedback_ts, feedback_id)) AS outcome
         FROM days JOIN targets ON feedback_ts < as_of GROUP BY ALL),
y AS (SELECT d.as_of, l.pred, coalesce(told.outcome, l.actual_outcome) AS y
      FROM days d JOIN l ON l.timestamp < d.as_of LEFT JOIN told ON told.as_of = d.as_of AND told.id = l.id),
c AS (SELECT days.as_of, count(y.pred) AS n_scored, count(y.y) AS n_labelled,
             count(*) FILTER (WHERE pred AND y) * 1.0 AS tp, count(*) FILTER (WHERE pred AND NOT y) * 1.0 AS fp,
             count(*) FILTER (WHERE NOT pred AND y) * 1.0 AS fn, count(*) FILTER (WHERE NOT pred AND NOT y) * 1.0 AS tn
      FROM days LEFT JOIN y ON y.as_of = days.as_of GROUP BY days.as_of),
m AS (SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f FROM c)
SELECT as_of, n_scored, n_labelled,
       CASE WHEN n_labelled > 0 THEN coalesce(tp / nullif(tp + fp, 0), 0) END AS precision,
       CASE WHEN n_labelled > 0 THEN coalesce(tp / nullif(tp + fn, 0), 0) END AS recall,
       CASE WHEN n_labelled > 0 THEN f END AS f1,
       CASE WHEN n_labelled > 0 THEN (tp + tn) / n_labelled END AS accuracy,
       CASE WHEN n_labelled > 0 THEN 0.47 - f END AS f1_drop
FROM m
"""

BIAS_AUDIT_SQL = f"""
WITH l AS (SELECT a.predicted_probability >= 0.7 AS pred, a.actual_outcome AS y, p.informacoes_pessoais AS who
           FROM ({ATTACHED_LOG_SQL}) a LEFT JOIN applicants p ON p.codigo_profissional = a.codigo_profissional),
g AS (SELECT 'pcd' AS attribute, coalesce(who.pcd, '') AS group_value, pred, y FROM l
      UNION ALL SELECT 'idade', coalesce(CAST(CAST(floor(who.idade / 10.0) * 10 AS INTEGER) AS VARCHAR), ''), pred, y FROM l),
c AS (SELECT attribute, group_value, count(*) AS n_scored, count(*) FILTER (WHERE pred) AS selected,
             count(*) FILTER (WHERE y) AS n_hired, count(*) FILTER (WHERE y AND pred) AS found FROM g GROUP BY ALL),
b AS (SELECT attribute, max(selected / n_scored) AS best FROM c WHERE group_value <> '' GROUP BY attribute)
SELECT c.attribute, group_value, n_scored, selected, selected / n_scored AS selection_rate,
       selected / n_scored / nullif(best, 0) AS impact_ratio, n_hired, found / nullif(n_hired, 0) AS recall
FROM c LEFT JOIN b ON b.attribute = c.attribute
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
c AS (SELECT count(*) FILTER (WHERE score >= 0.7 AND label = 1) * 1.0 AS tp,
             count(*) FILTER (WHERE score >= 0.7 AND label = 0) * 1.0 AS fp,
             count(*) FILTER (WHERE score < 0.7 AND label = 1) * 1.0 AS fn,
             count(*) FILTER (WHERE score < 0.7 AND label = 0) * 1.0 AS tn FROM s),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
             tp + fn AS n1, tn + fp AS n0, tp + fp + fn + tn AS n,
             coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc FROM c)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(n0 AS BIGINT) AS support FROM m
UNION ALL SELECT '1', p1, r1, f1, CAST(n1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', coalesce((p0 * n0 + p1 * n1) / nullif(n, 0), 0),
                 coalesce((r0 * n0 + r1 * n1) / nullif(n, 0), 0), coalesce((f0 * n0 + f1 * n1) / nullif(n, 0), 0),
                 CAST(n AS BIGINT) FROM m
"""

ROC_AUC_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
          FROM s p JOIN s n ON p.label = 1 AND n.label = 0),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM s)
SELECT CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) END AS roc_auc, np AS n_positive, nn AS n_negative
FROM pairs, c
"""

PR_CURVE_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
np AS (SELECT count(*) FILTER (WHERE label = 1) AS np FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s),
pts AS (SELECT t.threshold, count(*) FILTER (WHERE s.label = 1) * 1.0 / count(*) AS precision,
               count(*) FILTER (WHERE s.label = 1) * 1.0 / max(np.np) AS recall
        FROM t JOIN s ON s.score >= t.threshold, np GROUP BY t.threshold)
SELECT * FROM pts WHERE (SELECT np FROM np) > 0
UNION ALL SELECT CAST(NULL AS DOUBLE), 1.0, 0.0 FROM np WHERE np > 0
"""

PR_AUC_SQL = f"""
WITH c AS ({PR_CURVE_SQL}),
o AS (SELECT *, lag(recall) OVER w AS pr, lag(precision) OVER w AS pp FROM c
      WINDOW w AS (ORDER BY recall, precision DESC))
SELECT CASE WHEN count(*) > 0 THEN coalesce(sum((recall - pr) * (precision + pp) / 2), 0) END AS pr_auc FROM o
"""

DAILY_MODEL_QUALITY_SQL = f"""
WITH a AS (SELECT CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS day, predicted_probability >= 0.7 AS pred, actual_outcome AS y
           FROM ({ATTACHED_LOG_SQL})),
c AS (SELECT day, count(*) AS n_scored, count(y) AS n_labelled,
             count(*) FILTER (WHERE pred AND y) * 1.0 AS tp, count(*) FILTER (WHERE pred AND NOT y) * 1.0 AS fp,
             count(*) FILTER (WHERE NOT pred AND y) * 1.0 AS fn, count(*) FILTER (WHERE NOT pred AND NOT y) * 1.0 AS tn
      FROM a GROUP BY day)
SELECT day, n_scored, n_labelled,
       CASE WHEN n_labelled > 0 THEN coalesce(tp / nullif(tp + fp, 0), 0) END AS precision,
       CASE WHEN n_labelled > 0 THEN coalesce(tp / nullif(tp + fn, 0), 0) END AS recall,
       CASE WHEN n_labelled > 0 THEN coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) END AS f1,
       CASE WHEN n_labelled > 0 THEN (tp + tn) / n_labelled END AS accuracy
FROM c
"""

SCORE_CALIBRATION_SQL = f"""
SELECT bin, bin / 10.0 AS bin_start, count(*) AS n, avg(score) AS mean_score, avg(label) AS observed_rate
FROM (SELECT score, label, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin FROM ({LABELLED_SCORES_SQL}))
GROUP BY bin
"""
