"""Model bundle: the fitted model as Parquet tables plus a JSON manifest.

Layout under the bundle folder::

    vocabulary/    side, term, term_index, idf
    categories/    feature, value, feature_name, column_index
    skills/        skill, position
    coefficients/  feature_index, coefficient   (-1 holds the intercept)
    manifest/      one JSON line: version, block sizes

All tables are written with Spark, so the folder may live on any shared
file system.  Loading collects them, which is safe because their size is
fixed by the fit and recorded in the manifest.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from talentspark.operators.model import MatchModel, coefficient_table


def save_model(spark: SparkSession, model: MatchModel, path: str) -> str:
    vocab_rows = [("applicant", t, i, float(idf)) for i, (t, idf) in enumerate(model.applicant_vocab)] + \
                 [("job", t, i, float(idf)) for i, (t, idf) in enumerate(model.job_vocab)]
    spark.createDataFrame(vocab_rows, "side string, term string, term_index int, idf double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
    spark.createDataFrame([(f, v, f"{f}_{v}", i) for i, (f, v) in enumerate(model.categories)],
                          "feature string, value string, feature_name string, column_index int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/categories")
    spark.createDataFrame([(s, i) for i, s in enumerate(model.skills)], "skill string, position int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/skills")
    coefficient_table(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    manifest = {"version": model.version, **model.sizes,
                "tables": ["vocabulary", "categories", "skills", "coefficients"]}
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/manifest")
    return path


def read_manifest(spark: SparkSession, path: str) -> dict:
    """The bundle's manifest; raises when the bundle is missing."""
    lines = spark.read.text(f"{path}/manifest").collect()
    if not lines:
        raise FileNotFoundError(f"no model manifest under {path}")
    return json.loads(lines[0]["value"])


def load_model(spark: SparkSession, path: str) -> MatchModel:
    """Load a bundle written by :func:`save_model`; fails when it is missing."""
    manifest = read_manifest(spark, path)
    vocab = {"applicant": [], "job": []}
    for r in spark.read.parquet(f"{path}/vocabulary").orderBy("side", "term_index").collect():
        vocab[r["side"]].append((r["term"], r["idf"]))
    cats = [(r["feature"], r["value"]) for r in
            spark.read.parquet(f"{path}/categories").orderBy("column_index").collect()]
    skills = [r["skill"] for r in spark.read.parquet(f"{path}/skills").orderBy("position").collect()]
    coefs = {r["feature_index"]: r["coefficient"] for r in spark.read.parquet(f"{path}/coefficients").collect()}
    model = MatchModel(tuple(vocab["applicant"]), tuple(vocab["job"]), tuple(cats), tuple(skills),
                       version=manifest["version"])
    if model.n_features != manifest["features"]:
        raise ValueError(f"bundle {path} is inconsistent with its manifest")
    return model.with_coefficients([coefs[i] for i in range(model.n_features)], coefs[-1])


def model_layout(spark: SparkSession, model: MatchModel):
    """One row per feature index: its block, name and coefficient."""
    off = model.offsets()
    rows = []
    for i, (t, _) in enumerate(model.applicant_vocab):
        rows.append((off["applicant"] + i, "applicant_tfidf", t))
    for i, (t, _) in enumerate(model.job_vocab):
        rows.append((off["job"] + i, "job_tfidf", t))
    for i, (f, v) in enumerate(model.categories):
        rows.append((off["categories"] + i, "one_hot", f"{f}_{v}"))
    for i, s in enumerate(model.skills):
        rows.append((off["applicant_skills"] + i, "applicant_skill", f"applicant_has_{s}"))
    for i, s in enumerate(model.skills):
        rows.append((off["job_skills"] + i, "job_skill", f"job_requires_{s}"))
    rows.append((off["overlap"], "overlap", "common_skills_count"))
    rows.append((-1, "intercept", "intercept"))
    coefs = list(model.coefficients) + [model.intercept]
    return spark.createDataFrame([(i, b, n, float(coefs[i])) for i, b, n in rows],
                                 "feature_index int, block string, name string, coefficient double") \
        .withColumn("version", F.lit(model.version))
