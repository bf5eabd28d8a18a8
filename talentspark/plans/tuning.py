"""Choosing the match model's regularisation and decision threshold."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.operators import evaluate, features, model as mdl
from talentspark.operators.features import ROW_KEY
from talentspark.operators.folds import job_folds
from talentspark.plans import common
from talentspark.session import run_folder
from talentspark.sources.registry import ModelRegistry

RESULT = ("c double, n_rows long, n_hired long, roc_auc double, pr_auc double, threshold double, f1 double, "
          "f1_default double, best boolean")


def fitted_on(rows: DataFrame, cs: Sequence[float]) -> list[mdl.MatchModel]:
    """One model per value of ``cs``, all on the same vocabularies, categories and vectors."""
    layout = mdl.layout_from_fit(features.fit_vocabulary(rows), features.fit_categories(rows))
    vectors = mdl.weighted_vectors(rows, layout).checkpoint()
    n_rows = vectors.count()
    if not n_rows:
        return [layout.with_coefficients([0.0] * layout.n_features, 0.0) for _ in cs]
    return [mdl.train_logistic_regression(vectors, layout, total_weight=n_rows, c=c) for c in cs]


def tune_match_model(spark: SparkSession, data_dir: str, registry_dir: str | None = None, out_dir: str | None = None,
                     cs: Sequence[float] = (0.1, 1.0, 10.0), n_folds: int = 3) -> DataFrame:
    """Judge each weight ``c`` of the training loss on jobs that the model has not seen, and save the best model.

    Every fold of jobs is scored by models trained on the other folds.  The
    ``c`` with the largest area under the precision-recall curve is fitted again
    on all rows and becomes the next version in the registry at ``registry_dir``,
    with the threshold that gave the best F1.  ``out_dir`` keeps ``scores/``: every
    row's fold and its probability for each ``c``.  Folds are trained side by side.
    """
    out_dir = out_dir or run_folder(spark, "tuning")
    training = common.stored_training_table(spark, data_dir)
    rows = training.join(job_folds(training, n_folds), "codigo_vaga").checkpoint()

    def score_fold(fold: int) -> None:
        unseen = rows.where(F.col("fold") == fold)
        for c, fitted in zip(cs, fitted_on(rows.where(F.col("fold") != fold), cs)):
            mdl.score_rows(unseen, fitted).select(*ROW_KEY, "contratado", "fold", F.lit(float(c)).alias("c"), "probability") \
                .write.mode("append").parquet(f"{out_dir}/scores/trained_without={fold}/weight={c}")

    with ThreadPool(n_folds) as pool:
        pool.map(inheritable_thread_target(spark)(score_fold), range(n_folds))
    scores = spark.read.parquet(f"{out_dir}/scores").drop("trained_without", "weight")

    with ThreadPool(len(cs)) as pool:
        results = pool.map(inheritable_thread_target(spark)(lambda c: quality(scores.where(F.col("c") == c), float(c))), cs)
    best = max(results, key=lambda r: (r["pr_auc"] or 0.0, -r["c"]))
    if best["n_rows"]:
        registry = ModelRegistry(spark, registry_dir or f"{out_dir}/registry")
        registry.add(fitted_on(training, [best["c"]])[0], threshold=best["threshold"])
    return spark.createDataFrame([{**r, "best": r is best} for r in results], RESULT)


def quality(scores: DataFrame, c: float) -> dict:
    """Counts, areas and the best threshold of the scores of one ``c``."""
    hired, chosen = F.col("contratado") == 1, F.col("probability") >= evaluate.DECISION_THRESHOLD
    counts = scores.agg(F.count("*").alias("n_rows"), F.count_if(hired).alias("n_hired"), F.count_if(chosen).alias("chosen"),
                        F.count_if(hired & chosen).alias("found")).first()
    scored = scores.select(F.col("probability").alias("score"), F.col("contratado").alias("label"))
    marked = counts["n_hired"] + counts["chosen"]
    return {"c": c, "n_rows": counts["n_rows"], "n_hired": counts["n_hired"],
            "roc_auc": evaluate.roc_auc(scored).first()["roc_auc"], "pr_auc": evaluate.pr_auc(scored).first()["pr_auc"],
            **evaluate.best_threshold(scored).first().asDict(), "f1_default": 2 * counts["found"] / marked if marked else 0.0}
