"""Training rows from logged scores whose outcome has become known.

A logged score keeps the inputs it was made from, so together with its
outcome it is a training example like a past application.  Only what was known
at the cutoff may teach a model that is judged on later scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentspark.functions.text import combined_text
from talentspark.functions.vocab import CATEGORICAL_FEATURES
from talentspark.operators import drift, logs
from talentspark.operators.prepare import APPLICANT_TEXT_PARTS, JOB_TEXT_PARTS

TEXTS = ["applicant_text_features", "job_text_features"]


def known_outcomes(scores: DataFrame, valid_feedback: DataFrame, cutoff: datetime) -> DataFrame:
    """Scores logged before ``cutoff`` with the outcome that was known at that time; others are left out."""
    attached = logs.attach_feedback(scores.filter(F.col("timestamp") < F.lit(cutoff)),
                                    valid_feedback.filter(F.col("feedback_ts") < F.lit(cutoff)))
    return attached.filter(F.col("actual_outcome").isNotNull())


def logged_pairs(scores: DataFrame) -> DataFrame:
    """Texts and categories of logged scores, built from their payloads as a scoring request builds them."""
    parsed = scores.select("id", "predicted_probability", "actual_outcome",
                           drift.payload_values("input_features_applicant").alias("_applicant"),
                           drift.payload_values("input_features_job").alias("_job"))
    applicant, job = F.col("_applicant"), F.col("_job")
    categories = drift.monitored_categories(applicant, job)
    return parsed.select("id", "predicted_probability", F.col("actual_outcome").cast("int").alias("contratado"),
                         combined_text([applicant[part] for part in APPLICANT_TEXT_PARTS]).alias(TEXTS[0]),
                         combined_text([job[part] for part in JOB_TEXT_PARTS]).alias(TEXTS[1]),
                         *[value.alias(name) for name, value in categories.items()])


def retraining_rows(applications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Past applications and scores with outcomes as one training set; ``log_id`` names the score, if it is one."""
    categories = [c for c in CATEGORICAL_FEATURES if c in applications.columns]
    columns = ["contratado", *TEXTS, *categories]
    return (applications.select(F.lit(None).cast("long").alias("log_id"), *columns)
            .unionByName(logged_pairs(outcomes).select(F.col("id").alias("log_id"), *columns)))
