"""Similar jobs equal a comparison of all pairs of jobs."""

from __future__ import annotations

import pytest

from talentspark.operators import similar
from talentspark.plans.similar import SIMILAR_JOBS_SQL, similar_jobs
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_jobs_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(rows_of_spark(similar_jobs(spark, data_dir)), rows_of_duck(duck(data_dir), SIMILAR_JOBS_SQL))


def test_result_does_not_depend_on_the_block_size(spark, sf0001, monkeypatch):
    whole = rows_of_spark(similar_jobs(spark, sf0001))
    monkeypatch.setattr(similar, "BLOCK_ENTRIES", 300)
    assert whole and rows_of_spark(similar_jobs(spark, sf0001)) == whole


def test_equal_texts_and_texts_without_words(spark):
    jobs = [(f"{i:02}", "Java  developer" if i % 2 else "JAVA developer") for i in range(30)]
    jobs += [("40", "java tester"), ("50", ""), ("51", None), ("60", "welder")]
    outcomes = [(code, 3, 1) for code, _ in jobs if code != "00"] + [("00", 2, 0)]
    found = similar.similar_jobs(spark.createDataFrame(jobs, "codigo_vaga string, text string"),
                                 spark.createDataFrame(outcomes, "codigo_vaga string, n_applications long, n_hired long"))
    rows = {}
    for row in found.orderBy("codigo_vaga", "rank").collect():
        rows.setdefault(row["codigo_vaga"], []).append((row["similar_vaga"], row["likeness"]))
    assert set(rows) == {code for code, _ in jobs[:31]}
    assert rows["00"] == [(f"{i:02}", 1.0) for i in range(1, 11)]
    assert rows["03"] == [(f"{i:02}", 1.0) for i in range(1, 12) if i != 3]
    assert [code for code, _ in rows["40"]] == [f"{i:02}" for i in range(1, 11)]


def test_no_jobs(spark):
    jobs = spark.createDataFrame([], "codigo_vaga string, text string")
    outcomes = spark.createDataFrame([], "codigo_vaga string, n_applications long, n_hired long")
    assert similar.similar_jobs(jobs, outcomes).collect() == []
