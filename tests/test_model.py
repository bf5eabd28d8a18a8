"""Split, weights, training optimality, scoring and the model bundle."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentspark.operators import features, model as mdl
from talentspark.operators.features import ROW_KEY
from talentspark.plans import common, training
from talentspark.sources import bundle


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return training.fit_match_model(spark, sf001)


def test_split_quotas_are_within_one_and_sum_to_ceiling():
    for counts in ({0: 156, 1: 49}, {0: 7, 1: 3}, {0: 2, 1: 2}, {0: 1000, 1: 1}):
        quotas = mdl.split_quotas(counts, 0.2)
        assert sum(quotas.values()) == math.ceil(0.2 * sum(counts.values()))
        assert all(abs(quotas[k] - 0.2 * counts[k]) <= 1 for k in counts)


def test_split_is_stratified_exact_and_stable_under_repartitioning(spark, sf001):
    table = common.stored_training_table(spark, sf001)
    first = {tuple(r[:3]) + (r[3],) for r in mdl.stratified_split(table).collect()}
    again = {tuple(r[:3]) + (r[3],) for r in mdl.stratified_split(table.repartition(3, "codigo_profissional")).collect()}
    assert first == again
    n = table.count()
    assert len(first) == n
    tests = [r for r in first if r[3] == "test"]
    assert len(tests) == math.ceil(0.2 * n)
    labels = {r[2] for r in first}
    for label in labels:
        n_label = sum(1 for r in first if r[2] == label)
        assert abs(sum(1 for r in tests if r[2] == label) - 0.2 * n_label) <= 1


def test_split_of_a_tiny_table_ignores_labels(spark):
    # Made-up rows: one label has a single row, so the split is not stratified.
    rows = spark.createDataFrame([("1", 0, 1), ("1", 1, 0), ("1", 2, 0)], "codigo_vaga string, prospect_index int, contratado int")
    out = mdl.stratified_split(rows).collect()
    assert len(out) == 3 and sum(1 for r in out if r["split"] == "test") == 1


def test_class_weights_balance_the_train_rows(spark, sf001):
    split = mdl.stratified_split(common.stored_training_table(spark, sf001))
    train = split.filter(F.col("split") == "train")
    weights = mdl.class_weights(train).collect()
    total = train.count()
    assert abs(sum(r["n_rows"] * r["weight"] for r in weights) - total) < 1e-9
    for r in weights:
        assert abs(r["weight"] - total / (len(weights) * r["n_rows"])) < 1e-12


def test_fit_reaches_the_optimum_of_the_weighted_objective(spark, sf001, fitted):
    model = fitted["model"]
    table = common.stored_training_table(spark, sf001)
    train_keys = spark.read.parquet(fitted["train_rows"])
    split = spark.read.parquet(f"{fitted['out_dir']}/split")
    weights = mdl.class_weights(split.filter(F.col("split") == "train"))
    rows = (table.join(train_keys, ROW_KEY, "left_semi")
            .join(weights.select("contratado", "weight"), "contratado"))
    data = mdl.feature_vectors(rows, model).select("features", "contratado", "weight").collect()
    x = np.array([r["features"].toArray() for r in data])
    y = np.array([1.0 if r["contratado"] == 1 else -1.0 for r in data])
    w = np.array([r["weight"] for r in data])
    beta, b = np.array(model.coefficients), model.intercept
    s = -y * w / (1.0 + np.exp(y * (x @ beta + b)))
    gradient = np.concatenate([x.T @ s + beta, [s.sum()]])
    assert np.abs(gradient).max() <= 1e-4 * (1 + w.sum())


def test_factored_scores_equal_the_long_form_dot_product(spark, sf001, fitted):
    model = bundle.load_model(spark, fitted["bundle"])
    table = common.stored_training_table(spark, sf001)
    vocab, cats = features.fit_vocabulary(table), features.fit_categories(table)
    long_form = features.assemble_features(table, vocab, cats)
    coefs = spark.read.parquet(f"{fitted['bundle']}/coefficients")
    direct = {(r[0], r[1]): r[2] for r in mdl.score_long_features(long_form, table, coefs).collect()}
    factored = {(r[0], r[1]): r[2] for r in mdl.score_rows(table, model).select(*ROW_KEY, "probability").collect()}
    assert direct.keys() == factored.keys()
    assert max(abs(direct[k] - factored[k]) for k in direct) < 1e-9


def test_long_form_features_equal_the_mllib_vectors(spark, sf001, fitted):
    model = bundle.load_model(spark, fitted["bundle"])
    table = common.stored_training_table(spark, sf001)
    vocab, cats = features.fit_vocabulary(table), features.fit_categories(table)
    long_form = {}
    for r in features.assemble_features(table, vocab, cats).collect():
        long_form.setdefault((r[0], r[1]), {})[r[2]] = r[3]
    for r in mdl.feature_vectors(table, model).select(*ROW_KEY, "features").collect():
        v = r["features"]
        entries = {int(i): float(x) for i, x in zip(v.indices, v.values) if x != 0} if hasattr(v, "indices") else \
            {i: float(x) for i, x in enumerate(v.toArray()) if x != 0}
        expected = long_form.get((r[0], r[1]), {})
        assert entries.keys() == expected.keys()
        assert all(abs(entries[i] - expected[i]) < 1e-9 for i in entries)


def test_tfidf_rows_have_unit_length(spark, sf001):
    weights = training.tfidf_features(spark, sf001)
    norms = weights.groupBy(*ROW_KEY, "side").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert norms and all(abs(r["n"] - 1) < 1e-9 for r in norms)


def test_bundle_round_trip_keeps_the_model(spark, fitted, scratch_dir):
    model = fitted["model"]
    bundle.save_model(spark, model, f"{scratch_dir}/copy")
    again = bundle.load_model(spark, f"{scratch_dir}/copy")
    assert again == model
    assert bundle.read_manifest(spark, f"{scratch_dir}/copy")["version"] == "1.0"


def test_loading_a_missing_bundle_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        bundle.load_model(spark, f"{scratch_dir}/nothing-here")


def test_test_set_quality_rows(spark, fitted):
    rows = training.test_set_quality(spark, spark.read.parquet(fitted["test_scores"])).collect()
    by_key = {(r["label"], r["metric"]): r["value"] for r in rows}
    split = spark.read.parquet(f"{fitted['out_dir']}/split")
    assert by_key[("0", "support")] + by_key[("1", "support")] == split.filter("split = 'test'").count()
    assert all(0 <= v <= 1 for (label, metric), v in by_key.items() if metric != "support")
    assert {m for (l, m) in by_key if l == "all"} == {"accuracy", "macro_f1", "weighted_f1", "roc_auc", "pr_auc"}
