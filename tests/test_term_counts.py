"""Terms are counted text by text, with the same numbers as a plain count."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from talentspark.functions.text import term_counts, tokenize
from talentspark.operators import features

# Made-up texts, some null, empty or without tokens.
TEXTS = [None, "", "a . !", "Java java SQL de java", "é é ÉA éa zz", " ".join(f"w{i % 7}" for i in range(500))]


def training(spark):
    return spark.createDataFrame([(str(i), i, text, TEXTS[-1 - i]) for i, text in enumerate(TEXTS)],
                                 "codigo_vaga string, prospect_index int, applicant_text_features string, job_text_features string")


def test_counts_equal_a_plain_count(spark):
    rows = training(spark).select(tokenize(F.col("applicant_text_features")).alias("tokens"),
                                  term_counts(F.col("applicant_text_features")).alias("counts")).collect()
    assert [{c["term"]: c["tf"] for c in r["counts"]} for r in rows] == [dict(Counter(r["tokens"])) for r in rows]
    assert all(len({c["term"] for c in r["counts"]}) == len(r["counts"]) for r in rows)


def test_weights_need_no_task_that_gathers_terms(spark, capsys):
    rows = training(spark)
    vocabulary = features.fit_vocabulary(rows).localCheckpoint()
    weights = features.tfidf_features(rows, vocabulary)
    lengths = Counter()
    for r in weights.collect():
        lengths[r["codigo_vaga"], r["side"]] += r["weight"] ** 2
    assert len(lengths) == 6 and all(math.isclose(v, 1.0) for v in lengths.values())
    capsys.readouterr()
    weights.explain("formatted")
    plan = capsys.readouterr().out
    assert "Window" not in plan and not [line for line in plan.splitlines() if line.startswith("Keys") and "term#" in line]


def test_feature_vectors_need_no_task_that_gathers_terms(spark, capsys):
    rows = training(spark).withColumn("local", F.lit("Recife"))
    vocabulary, categories = features.fit_vocabulary(rows).localCheckpoint(), features.fit_categories(rows).localCheckpoint()
    vectors = features.assemble_features(rows, vocabulary, categories)
    weights = features.tfidf_features(rows, vocabulary).count()
    assert vectors.filter(F.col("feature_index") < vocabulary.count()).count() == weights
    capsys.readouterr()
    vectors.explain("formatted")
    assert "Window" not in capsys.readouterr().out
