"""Sharing applicants out among jobs equals one pass over all pairs in order."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from talentspark.operators import logs
from talentspark.operators.assign import assign_candidates
from talentspark.plans import monitoring
from tests.support import rows_of_spark

SCHEMA = "codigo_vaga string, codigo_profissional string, predicted_probability double"


def one_pass(pairs: list[tuple], places: int) -> list[tuple]:
    jobs, busy, plan = Counter(), set(), []
    for job, applicant, probability in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if jobs[job] < places and applicant not in busy:
            jobs[job] += 1
            busy.add(applicant)
            plan.append((job, jobs[job], applicant, round(probability, 6)))
    return sorted(plan, key=repr)


@pytest.mark.parametrize("seed, places", [(0, 1), (1, 2), (2, 5)])
def test_rounds_equal_one_pass_with_ties_and_a_hot_job(spark, seed, places):
    rng = random.Random(seed)
    pairs = {(str(min(rng.randrange(12), rng.randrange(12))), f"0{rng.randrange(40)}"): rng.randrange(6) / 5 for _ in range(250)}
    rows = [(*pair, probability) for pair, probability in pairs.items()]
    # A pair without a usable probability or without an id takes no place.
    odd = [("0", "nan", float("nan")), ("0", "null", None), (None, "job", 0.9), ("0", None, 0.9)]
    assert rows_of_spark(assign_candidates(spark.createDataFrame(rows + odd, SCHEMA), places)) == one_pass(rows, places)


def test_no_pairs_give_no_plan(spark):
    assert assign_candidates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plan_of_the_log_leaves_out_hired_applicants(spark, sf001):
    hired = {r[0] for r in monitoring.attached_log(spark, sf001).filter("actual_outcome").select("codigo_profissional").collect()}
    latest = logs.latest_prediction(monitoring.prediction_logs(spark, sf001)).select("codigo_vaga", "codigo_profissional", "predicted_probability")
    pairs = [tuple(r) for r in latest.collect() if r["codigo_profissional"] not in hired]
    assert hired and rows_of_spark(monitoring.assign_candidates(spark, sf001)) == one_pass(pairs, 5)
