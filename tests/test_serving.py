"""Request validation, ranking, logging, recommendations and backtesting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentspark.operators import recommend, requests as req
from talentspark.operators.model import MatchModel
from talentspark.plans import common, serving
from talentspark.plans.prediction_log import open_log
from talentspark.sources import bundle
from talentspark.sources.tables import SCORE_REQUESTS


def _request(job_fields, applicants):
    return (1, None, job_fields, applicants)


def test_missing_fields_reject_the_whole_request(spark):
    # Made-up request: one applicant lacks a CV, another applicant entry is complete.
    job = {f: "x" for f in SCORE_REQUESTS["job"].dataType.fieldNames()}
    good = {f: "y" for f in SCORE_REQUESTS["applicants"].dataType.elementType.fieldNames()}
    bad = dict(good, cv_completo=None)
    rows = [(1, None, job, [good, bad]), (2, None, dict(job, pais=None), None), (3, None, job, []),
            (4, None, job, [good] * 11 + [dict(good, local=None)])]
    df = spark.createDataFrame(rows, SCORE_REQUESTS)
    out = {r["request_id"]: r for r in req.validate_requests(df).collect()}
    assert out[1]["errors"] == ["applicants[1].cv_completo"] and not out[1]["valid"]
    assert out[2]["errors"] == ["applicants", "job.pais"] and out[2]["n_applicants"] is None
    assert out[3]["valid"] and out[3]["n_applicants"] == 0
    assert out[4]["errors"] == ["applicants[11].local"]
    assert req.expand_requests(df).count() == 0


def test_ranking_laws_and_log_rows(spark, sf001, scratch_dir):
    requests = spark.read.schema(SCORE_REQUESTS).parquet(f"{sf001}/score_requests.parquet")
    ranked = serving.rank_and_log(spark, requests, common.model_path(spark, sf001), scratch_dir,
                                  open_log(spark, f"{scratch_dir}/prediction_log"))
    rows = ranked.collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    for items in by_request.values():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(1, len(items) + 1))
        assert all(a["probability"] >= b["probability"] for a, b in zip(items, items[1:]))
    assert len(rows) == req.expand_requests(requests).count()
    logged = open_log(spark, f"{scratch_dir}/prediction_log").read()
    assert logged.count() == len(rows)
    assert logged.filter(F.col("actual_outcome").isNotNull()).count() == 0
    assert logged.select("id").distinct().count() == len(rows)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    assert rejected.count() == req.validate_requests(requests).filter(~F.col("valid")).count()


def test_recommendations_equal_ranking_every_pair(spark, sf001):
    model = bundle.load_model(spark, common.model_path(spark, sf001))
    jobs, applicants, hired = serving.recommendation_inputs(spark, sf001)
    for overlap_weight in (None, -0.5, 3.0):
        m = model
        if overlap_weight is not None:
            coefs = list(model.coefficients)
            coefs[model.offsets()["overlap"]] = overlap_weight
            m = model.with_coefficients(coefs, model.intercept)
        fast = sorted(tuple(r) for r in recommend.recommend_candidates(jobs, applicants, hired, m).collect())
        slow = sorted(tuple(r) for r in recommend.recommend_by_all_pairs(jobs, applicants, hired, m).collect())
        assert [r[:3] for r in fast] == [r[:3] for r in slow]
        assert max(abs(a[3] - b[3]) for a, b in zip(fast, slow)) < 1e-12


@pytest.mark.parametrize("overlap_weight", [0.7, -0.7])
def test_a_job_with_very_many_hires_is_ranked_in_ranges(spark, monkeypatch, overlap_weight):
    # Made-up applicants with few distinct texts, so that ties and large skill sets occur.
    layout = MatchModel((("python", 1.0), ("vendas", 2.0)), (("dados", 1.0),), (("local", "a"),), ("sql", "java"))
    model = layout.with_coefficients([0.4, -0.3, 0.2, 0.1, 0.3, -0.2, 0.1, 0.2, overlap_weight], -1.0)
    texts = ["python sql", "python vendas", "vendas java", "sql java", "vendas", ""]
    applicants = spark.createDataFrame([(f"{i:04}", texts[i * i % 6], "ab"[i % 2]) for i in range(3000)],
                                       "codigo_profissional string, applicant_text_features string, local string")
    jobs = spark.createDataFrame([("1", "dados sql"), ("2", "java"), ("3", "")], "codigo_vaga string, job_text_features string")
    hired = spark.createDataFrame([("1", f"{i:04}") for i in range(3000) if i % 50] + [("2", "0001")], "codigo_vaga string, codigo_profissional string")
    ranges = []
    cut = recommend.in_ranges
    monkeypatch.setattr(recommend, "in_ranges", lambda *args: ranges.append(cut(*args)) or ranges[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fast = sorted(tuple(r) for r in recommend.recommend_candidates(jobs, applicants, hired, model).collect())
        slow = sorted(tuple(r) for r in recommend.recommend_by_all_pairs(jobs, applicants, hired, model).collect())
        sizes = [r["count"] for r in ranges[0].groupBy("_range").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r[:3] for r in fast] == [r[:3] for r in slow] and len(fast) == 30
    assert len(sizes) > 4 and max(sizes) < 1500


def test_recommendations_leave_out_hired_pairs(spark, sf001):
    out = serving.recommend_candidates(spark, sf001)
    _, _, hired = serving.recommendation_inputs(spark, sf001)
    assert out.join(hired, ["codigo_vaga", "codigo_profissional"], "left_semi").count() == 0
    assert out.groupBy("codigo_vaga").agg(F.max("rank").alias("m")).filter("m > 10").count() == 0


def test_backtest_totals(spark, sf001):
    row = serving.backtest(spark, sf001).first()
    assert row["predictions"] == row["hires"] + row["non_hires"]
    assert row["true_positive"] <= min(row["hires"], row["predicted_positive"])


def test_salted_skill_join_gives_the_same_recommendations(spark, sf001, monkeypatch):
    model = bundle.load_model(spark, common.model_path(spark, sf001))
    jobs, applicants, hired = serving.recommendation_inputs(spark, sf001)
    broadcast = sorted(tuple(r) for r in recommend.recommend_candidates(jobs, applicants, hired, model).collect())
    monkeypatch.setattr(recommend, "SET_SKILL_BROADCAST_ROWS", 0)
    salted = sorted(tuple(r) for r in recommend.recommend_candidates(jobs, applicants, hired, model).collect())
    assert salted == broadcast
