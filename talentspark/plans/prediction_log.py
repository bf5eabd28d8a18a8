"""The lasting prediction log: scores are added, feedback sets outcomes, drift is reported from all of it.

The log is cut into the UTC days of its scores.  New scores are added beside
the old ones, and only days on which an outcome changes are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.functions.timeutil import utc_date
from talentspark.operators import drift, logs
from talentspark.session import run_folder
from talentspark.sources.lasting import LastingTable
from talentspark.sources.tables import PREDICTION_LOGS, read_table

# The outcome a score was logged with; it holds as long as no message labels the score.
LOGGED_OUTCOME = "logged_outcome"


def open_log(spark: SparkSession, path: str) -> LastingTable:
    return LastingTable(spark, path, utc_date(F.col("timestamp")))


def append_scores(log: LastingTable, scores: DataFrame) -> None:
    """Add the scores whose ids the log does not have yet."""
    scores = scores.select(*PREDICTION_LOGS.fieldNames(), F.col("actual_outcome").alias(LOGGED_OUTCOME))
    stored = log.read(log.parts_of(scores))
    if stored is not None:
        scores = scores.join(stored.select("id"), "id", "left_anti").select(*stored.columns)
        if scores.isEmpty():
            return
    log.add(scores)


def settle_outcomes(log: LastingTable, feedback: DataFrame) -> None:
    """Give every score the outcome that all valid messages together say it has; write only days that change."""
    stored = log.read()
    changed = logs.changed_outcomes(stored, feedback, LOGGED_OUTCOME).checkpoint()
    days = log.parts_of(changed)
    if days:
        updates = changed.select(F.col("id").alias("target_id"), "new_outcome")
        log.replace(logs.apply_outcomes(log.read(days), updates))


def report_drift(log: LastingTable, metrics_dir: str) -> DataFrame:
    """Write the drift report of the whole log and its drift runs; return the report."""
    stored = log.read()
    drift.write_drift_metrics(drift.drift_report(drift.resolve_log_features(stored), stored), f"{metrics_dir}/metrics")
    metrics = log.spark.read.parquet(f"{metrics_dir}/metrics").select(*drift.METRIC_COLUMNS)
    drift.drift_run_events(metrics).write.mode("overwrite").parquet(f"{metrics_dir}/drift_runs")
    return metrics


def maintain_prediction_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Bring the lasting log up to date with the tables of ``data_dir`` and return it.

    Logged scores come first, then those of all valid scoring requests, then
    outcomes from feedback, then the drift report of the whole log, which is
    written to ``metrics`` beside it.  Running it again on the same tables
    changes nothing.  ``log_dir`` names the log's folder; without it the run
    gets one of its own in the shared folder.
    """
    from talentspark.plans import common, serving
    log_dir = log_dir or run_folder(spark, "maintained_log")
    log = open_log(spark, f"{log_dir}/log")
    append_scores(log, read_table(spark, data_dir, "prediction_logs"))
    serving.rank_and_log(spark, read_table(spark, data_dir, "score_requests"), common.model_path(spark, data_dir),
                         run_folder(spark, "maintained_log_requests"), log)
    settle_outcomes(log, logs.validate_feedback(read_table(spark, data_dir, "hire_feedback")))
    report_drift(log, f"{log_dir}/drift")
    return log.read().select(*logs.LOG_COLUMNS)


# The maintained log over the raw tables; ``{learned}`` stands for a table ``(id, predicted_probability)`` of the
# model's scores.
MAINTAINED_LOG_SQL = """
WITH whole AS (
    SELECT id, timestamp, codigo_vaga, codigo_profissional, predicted_probability, actual_outcome FROM prediction_logs
    UNION ALL
    SELECT l.id, r.received_at, r.job.codigo_vaga, r.applicants[l.id % 1000000 + 1].codigo_profissional,
           l.predicted_probability, NULL
    FROM {learned} l JOIN score_requests r ON r.request_id = l.id // 1000000),
messages AS (
    SELECT DISTINCT feedback_id, feedback_ts, codigo_vaga, codigo_profissional, was_hired FROM hire_feedback
    WHERE codigo_vaga IS NOT NULL AND codigo_profissional IS NOT NULL AND was_hired IS NOT NULL),
targets AS (
    SELECT m.feedback_id, m.feedback_ts, m.was_hired, arg_max(w.id, (w.timestamp, w.id)) AS id
    FROM messages m JOIN whole w ON w.codigo_vaga = m.codigo_vaga AND w.codigo_profissional = m.codigo_profissional
                                AND w.timestamp <= m.feedback_ts
    GROUP BY ALL),
outcomes AS (SELECT id, arg_max(was_hired, (feedback_ts, feedback_id)) AS outcome FROM targets GROUP BY id)
SELECT w.id, w.timestamp, w.codigo_vaga, w.codigo_profissional, w.predicted_probability,
       CASE WHEN o.id IS NULL THEN w.actual_outcome ELSE o.outcome END AS actual_outcome
FROM whole w LEFT JOIN outcomes o ON o.id = w.id
"""
