"""Retraining: what was known at the cutoff, training rows from logged scores, and model versions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from talentspark.functions.vocab import CATEGORICAL_FEATURES
from talentspark.operators import requests as req, retrain
from talentspark.operators.model import MatchModel
from talentspark.plans import common, retraining, training
from talentspark.sources.registry import ModelRegistry
from talentspark.sources.tables import HIRE_FEEDBACK, PREDICTION_LOGS, read_table
from tests.support import duck, rows_of_spark

CUTOFF = datetime(2026, 5, 11, tzinfo=timezone.utc)


def test_later_messages_and_scores_teach_nothing(spark):
    def hours(n: int) -> datetime:
        return CUTOFF + timedelta(hours=n)

    # Made-up scores and messages around the cutoff.
    scores = spark.createDataFrame([
        (1, hours(-9), "1", "a", 0.5, None, "{}", "{}"), (2, hours(-9), "1", "b", 0.5, None, "{}", "{}"),
        (3, hours(-9), "1", "c", 0.5, False, "{}", "{}"), (4, hours(0), "1", "a", 0.5, True, "{}", "{}")], PREDICTION_LOGS)
    messages = [(1, hours(-2), "1", "a", True), (2, hours(0), "1", "a", False), (3, hours(1), "1", "b", True), (4, hours(1), "1", "c", True)]
    found = [retrain.known_outcomes(scores, spark.createDataFrame(part, HIRE_FEEDBACK), CUTOFF)
             .select("id", "actual_outcome").orderBy("id").collect() for part in (messages, messages[:1])]
    assert found[0] == found[1] == [(1, True), (3, False)]


def test_logged_scores_give_the_features_they_were_made_from(spark, sf0001):
    pairs = req.pair_features_input(req.expand_request_pairs(read_table(spark, sf0001, "score_requests")))
    logged = retrain.logged_pairs(req.prediction_log_rows(pairs.withColumn("probability", F.lit(0.5))))
    columns = [*retrain.TEXTS, *[c for c in CATEGORICAL_FEATURES if c in pairs.columns]]
    expected = pairs.select(req.log_id(F.col("request_id"), F.col("applicant_index")).alias("id"), *columns)
    assert rows_of_spark(logged.select("id", *columns)) == rows_of_spark(expected)


def test_saving_a_version_keeps_the_earlier_ones(spark, scratch_dir):
    registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    assert registry.newest() == 0
    with pytest.raises(FileNotFoundError):
        registry.load()
    layout = MatchModel((("python", 1.5),), (), (("local", "x"),), ("sql",))
    for weight in (1.0, 2.0):
        registry.add(layout.with_coefficients([weight] * layout.n_features, weight), spark.createDataFrame([(7,)], "log_id long"))
    assert [registry.load(v).intercept for v in (1, 2, None)] == [1.0, 2.0, 2.0]
    assert [registry.load(v).version for v in (1, 2)] == ["1", "2"] and registry.log_ids(1).collect() == [(7,)]


def test_scoring_fails_without_the_named_model(spark, sf0001, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        training.score_pairs(spark, sf0001, f"{scratch_dir}/none")


def test_retrained_model_is_compared_on_later_scores(spark, sf0001, scratch_dir):
    registry = ModelRegistry(spark, scratch_dir)
    registry.add(common.fitted_layout(spark, sf0001).with_coefficients(
        [0.0] * common.fitted_layout(spark, sf0001).n_features, 0.0))
    report = {r["metric"]: (r["live"], r["retrained"]) for r in retraining.retrain_with_feedback(spark, sf0001, scratch_dir).collect()}
    scored = duck(sf0001).execute(retraining.LATER_SCORES_SQL).fetchone()
    assert (report["n_rows"][0], report["n_hired"][0]) == (report["n_rows"][1], report["n_hired"][1]) == scored[:2]
    assert report["accuracy"][0] == pytest.approx(scored[2]) and len(report) == 8
    assert registry.newest() == 2 and registry.log_ids().count() > 0 and registry.load(1).intercept == 0.0
