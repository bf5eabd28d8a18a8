"""Tuning judges every row by a model that never saw its job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentspark.operators import evaluate, model as mdl
from talentspark.operators.folds import job_folds
from talentspark.plans import common, tuning
from talentspark.sources.registry import ModelRegistry


def test_folds_hold_equally_many_jobs(spark):
    rows = spark.range(500).select((F.col("id") % 100).cast("string").alias("codigo_vaga"))
    folds = {r["codigo_vaga"]: r["fold"] for r in job_folds(rows, 3).collect()}
    sizes = [list(folds.values()).count(f) for f in range(3)]
    assert len(folds) == 100 and sorted(sizes) == [33, 33, 34]
    assert {r["codigo_vaga"]: r["fold"] for r in job_folds(rows.repartition(7), 3).collect()} == folds


def test_best_threshold_equals_trying_every_score(spark):
    scores = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.6, 0), (0.3, 0), (0.2, 1), (0.1, 0)]
    def f1(t):
        found = sum(label for s, label in scores if s >= t)
        return 2 * found / (sum(s >= t for s, _ in scores) + 4)
    best = evaluate.best_threshold(spark.createDataFrame(scores, "score double, label int")).first()
    assert (best["f1"], best["threshold"]) == max((f1(s), s) for s, _ in scores)


def test_tuning_scores_unseen_jobs_and_saves_the_best_model(spark, sf0001, scratch_dir):
    registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    registry.add(mdl.MatchModel((), (), (), coefficients=(0.0,) * 63))
    rows = tuning.tune_match_model(spark, sf0001, registry.path, f"{scratch_dir}/tuning").orderBy("c").collect()
    training = common.stored_training_table(spark, sf0001)
    assert [r["c"] for r in rows] == [0.1, 1.0, 10.0]
    assert {r["n_rows"] for r in rows} == {training.count()}
    assert all(r["f1"] >= r["f1_default"] for r in rows)
    best = next(r for r in rows if r["best"])
    assert sum(r["best"] for r in rows) == 1 and best["pr_auc"] == max(r["pr_auc"] for r in rows)

    # The first fold again, by hand, with the middle c.
    scores = spark.read.parquet(f"{scratch_dir}/tuning/scores")
    assert scores.groupBy("codigo_vaga").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    fold = scores.where("fold = 0 and c = 1")
    unseen = training.join(fold.select("codigo_vaga").distinct(), "codigo_vaga", "left_semi")
    others = training.join(fold.select("codigo_vaga").distinct(), "codigo_vaga", "left_anti")
    again = mdl.score_rows(unseen, tuning.fitted_on(others, [1.0])[0]).select("codigo_vaga", "prospect_index", F.col("probability").alias("p"))
    compared = fold.join(again, ["codigo_vaga", "prospect_index"])
    assert compared.count() == fold.count() > 0
    assert compared.agg(F.max(F.abs(F.col("p") - F.col("probability")))).first()[0] < 1e-3

    assert registry.newest() == 2 and registry.threshold(1) is None
    assert registry.threshold() == pytest.approx(best["threshold"])
    assert registry.load().n_features > 63 and registry.load(1).n_features == 63
