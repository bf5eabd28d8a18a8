"""Retraining the match model with what hiring feedback has taught since."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.operators import evaluate, features, model as mdl, retrain
from talentspark.plans import common, monitoring
from talentspark.session import run_folder
from talentspark.sources import bundle
from talentspark.sources.registry import ModelRegistry

CUTOFF = datetime(2026, 5, 11, tzinfo=timezone.utc)


def retrain_with_feedback(spark: SparkSession, data_dir: str, registry_dir: str | None = None,
                          cutoff: datetime = CUTOFF) -> DataFrame:
    """Train on all applications and the outcomes known at ``cutoff``; compare with the live model on later scores.

    The new model becomes the next version in the registry at ``registry_dir``
    (by default one of the run's own), with the ids of the logged scores that
    it learned from.  An empty registry gets the live model as version 1 first.
    Both models are judged on the same scores: those logged from ``cutoff`` on
    whose outcome is known by now.
    """
    run = run_folder(spark, "retraining")
    registry = ModelRegistry(spark, registry_dir or f"{run}/registry")
    if not registry.newest():
        registry.add(bundle.load_model(spark, common.model_path(spark, data_dir)))

    scores, feedback = monitoring.prediction_logs(spark, data_dir), monitoring.valid_feedback(spark, data_dir)
    retrain.retraining_rows(common.stored_training_table(spark, data_dir), retrain.known_outcomes(scores, feedback, cutoff)) \
        .write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    layout = mdl.layout_from_fit(features.fit_vocabulary(rows), features.fit_categories(rows))
    registry.add(mdl.fit_weighted(rows, layout), rows.filter(F.col("log_id").isNotNull()).select("log_id"))

    later = monitoring.attached_log(spark, data_dir).filter(
        (F.col("timestamp") >= F.lit(cutoff)) & F.col("actual_outcome").isNotNull())
    mdl.score_rows(retrain.logged_pairs(later), registry.load(), key=["id"]) \
        .select("id", "contratado", "predicted_probability", "probability").write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    live, retrained = (evaluate.quality_summary(judged.select(F.col(c).alias("score"), F.col("contratado").alias("label")))
                       for c in ("predicted_probability", "probability"))
    return (live.withColumnRenamed("value", "live").join(retrained.withColumnRenamed("value", "retrained"), "metric")
            .select("metric", "live", "retrained"))


# The scores that the two models are judged on: their number, the hired ones and the live model's accuracy.
LATER_SCORES_SQL = """
WITH messages AS (
    SELECT DISTINCT feedback_id, feedback_ts, codigo_vaga, codigo_profissional, was_hired FROM hire_feedback
    WHERE codigo_vaga IS NOT NULL AND codigo_profissional IS NOT NULL AND was_hired IS NOT NULL),
targets AS (
    SELECT m.feedback_id, m.feedback_ts, m.was_hired, arg_max(l.id, (l.timestamp, l.id)) AS id
    FROM messages m JOIN prediction_logs l ON l.codigo_vaga = m.codigo_vaga AND l.codigo_profissional = m.codigo_profissional
                                          AND l.timestamp <= m.feedback_ts
    GROUP BY ALL),
outcomes AS (SELECT id, arg_max(was_hired, (feedback_ts, feedback_id)) AS outcome FROM targets GROUP BY id),
known AS (
    SELECT predicted_probability >= 0.7 AS chosen, coalesce(o.outcome, l.actual_outcome) AS hired
    FROM prediction_logs l LEFT JOIN outcomes o USING (id) WHERE l.timestamp >= TIMESTAMPTZ '2026-05-11 00:00:00+00')
SELECT count(*), count_if(hired), avg(CAST(chosen = hired AS INTEGER)) FROM known WHERE hired IS NOT NULL
"""
