"""Job versions under late exports, rows read as of a time, and reasons against all contributions."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from talentspark.operators import evaluate, explain, history, requests as req
from talentspark.operators.model import feature_vectors
from talentspark.plans import common
from talentspark.sources import bundle
from talentspark.sources.tables import JOB_POSTINGS, read_table

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def export(job: str, hour: int, title: str, extra: str = "") -> tuple:
    """A made-up export of a job."""
    return job, START + timedelta(hours=hour), json.dumps({"informacoes_basicas": {"titulo_vaga": title, "x": extra}})


def versions(table) -> list:
    return [(r["codigo_vaga"], r["version"], r["titulo_vaga"], r["valid_from"], r["valid_to"], r["changed"])
            for r in table.orderBy("codigo_vaga", "version").collect()]


def test_rows_are_read_against_the_job_as_it_stood(spark):
    table = history.job_versions(spark.createDataFrame([export("1", 2, "a"), export("1", 4, "b")], JOB_POSTINGS))
    rows = spark.createDataFrame([(i, "1", START + timedelta(hours=i)) for i in range(1, 6)] + [(8, "9", START), (9, "1", None)],
                                 "i int, codigo_vaga string, scored timestamp")
    found = {r["i"]: r["job_then"] and r["job_then"]["titulo_vaga"] for r in history.as_of(rows, table, "scored").collect()}
    assert found == {1: None, 2: "a", 3: "a", 4: "b", 5: "b", 8: None, 9: None}


@pytest.mark.parametrize("common_skill_weight", [None, -3.0])
def test_reasons_equal_sorting_all_contributions(spark, sf0001, common_skill_weight):
    model = bundle.load_model(spark, common.model_path(spark, sf0001))
    offsets = model.offsets()
    if common_skill_weight is not None:
        weights = list(model.coefficients)
        weights[offsets["overlap"]] = common_skill_weight
        model = model.with_coefficients(weights, model.intercept)
    pairs = req.pair_features_input(req.expand_request_pairs(read_table(spark, sf0001, "score_requests"))).cache()
    allowed = set(range(offsets["applicant"], offsets["applicant"] + len(model.applicant_vocab))) | {offsets["overlap"]}
    allowed |= {offsets["categories"] + i for i, (feature, _) in enumerate(model.categories) if feature == "local"}
    allowed |= {offsets["applicant_skills"] + i for i in range(len(model.skills))}
    rows = pairs.withColumns({c: F.lit("") for c in model.categorical_features() if c not in pairs.columns})
    expected = {}
    for row in feature_vectors(rows, model).select(*req.PAIR_KEY, "features").collect():
        parts = [(i, v * model.coefficients[i]) for i, v in zip(row["features"].indices.tolist(), row["features"].values.tolist())
                 if i in allowed and v * model.coefficients[i] != 0]
        for reason, (index, value) in enumerate(sorted(parts, key=lambda p: (-round(abs(p[1]), 12), p[0]))[:5], 1):
            expected[row["request_id"], row["applicant_index"], reason] = (index, value)
    found = {(r["request_id"], r["applicant_index"], r["reason"]): (r["feature_index"], r["contribution"])
             for r in explain.explain_pairs(pairs, model, req.PAIR_KEY).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(abs(found[k][1] - expected[k][1]) < 1e-9 for k in found)
    assert sum(found[k][0] != expected[k][0] for k in found) <= len(found) // 100


def test_area_is_exact_when_all_scores_are_tiny(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(500) / 1e7, int(draw.random() < 0.3)) for _ in range(2000)]
    good, bad = [s for s, y in rows if y], [s for s, y in rows if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in good for b in bad)
    found = evaluate.roc_auc(spark.createDataFrame(rows, "score double, label int")).first()
    assert abs(found["roc_auc"] - wins / (len(good) * len(bad))) < 1e-12
