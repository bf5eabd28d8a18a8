"""Feature, training and model jobs over the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.functions.rows import inline_rows
from talentspark.operators import evaluate, features, model as mdl, requests as req
from talentspark.operators.features import ROW_KEY
from talentspark.functions.vocab import SKILLS, STOP_WORDS
from talentspark.plans import common
from talentspark.plans.preparation import TRAINING_TABLE_SQL, sql_list
from talentspark.plans.serving import REQUEST_ERRORS_SQL
from talentspark.session import run_folder
from talentspark.sources import bundle
from talentspark.sources.tables import read_table


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize_texts(common.training_table(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_vocabulary(common.stored_training_table(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = common.fitted_layout(spark, data_dir)
    return features.tfidf_features(common.stored_training_table(spark, data_dir), layout.vocabulary_frame(spark))


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.extract_skills(common.training_table(spark, data_dir))


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_categories(common.stored_training_table(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring-request pairs with the layout fitted on the training table."""
    categories = common.fitted_layout(spark, data_dir).categories_table(spark)
    pairs = req.pair_features_input(req.expand_request_pairs(read_table(spark, data_dir, "score_requests")))
    return features.one_hot_encode(pairs, req.PAIR_KEY, categories)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = common.fitted_layout(spark, data_dir)
    sizes = (len(layout.applicant_vocab), len(layout.job_vocab), len(layout.categories))
    return features.assemble_features(common.stored_training_table(spark, data_dir), layout.vocabulary_frame(spark),
                                      layout.categories_table(spark), sizes=sizes)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.stratified_split(common.stored_training_table(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = mdl.stratified_split(common.stored_training_table(spark, data_dir))
    return mdl.class_weights(split.filter(F.col("split") == "train"))


def fit_match_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_features: int = features.DEFAULT_MAX_FEATURES, test_share: float = 0.2,
                    seed: int = 42, max_iter: int = 1000) -> dict:
    """Train end to end and save the bundle; returns paths and the fitted model.

    Vocabularies and categories are fitted on all training rows; the model on
    the train split with balanced class weights.  Writes ``bundle/`` (the
    model tables and manifest), ``train_rows/`` (keys used for training) and
    ``test_scores/`` (test rows with their probabilities) under ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "match_model")
    training = common.stored_training_table(spark, data_dir)
    if max_features == features.DEFAULT_MAX_FEATURES:
        layout = common.fitted_layout(spark, data_dir)
    else:
        layout = mdl.layout_from_fit(features.fit_vocabulary(training, max_features),
                                     features.fit_categories(training))

    split = mdl.stratified_split(training, test_share=test_share, seed=seed)
    split.write.mode("overwrite").parquet(f"{out_dir}/split")
    split = spark.read.parquet(f"{out_dir}/split")
    train_keys = split.filter(F.col("split") == "train").select(*ROW_KEY, "contratado")
    train_keys.select(*ROW_KEY).write.mode("overwrite").parquet(f"{out_dir}/train_rows")
    weights = mdl.class_weights(train_keys)
    train_rows = (training.join(split.filter(F.col("split") == "train").select(*ROW_KEY), ROW_KEY, "left_semi")
                  .join(F.broadcast(weights.select("contratado", "weight")), "contratado"))
    counts = weights.collect()
    vectors = mdl.feature_vectors(train_rows, layout)
    fitted = mdl.train_logistic_regression(vectors, layout, max_iter=max_iter,
                                           total_weight=sum(r["n_rows"] * r["weight"] for r in counts))
    bundle.save_model(spark, fitted, f"{out_dir}/bundle")

    test_rows = training.join(split.filter(F.col("split") == "test").select(*ROW_KEY), ROW_KEY, "left_semi")
    scored = mdl.score_rows(test_rows, fitted)
    scored.select(*ROW_KEY, "codigo_profissional", "contratado", "probability") \
        .write.mode("overwrite").parquet(f"{out_dir}/test_scores")
    common.remember_model(spark, data_dir, f"{out_dir}/bundle")
    return {"bundle": f"{out_dir}/bundle", "test_scores": f"{out_dir}/test_scores",
            "train_rows": f"{out_dir}/train_rows", "model": fitted, "out_dir": out_dir}


def test_set_quality(spark: SparkSession, test_scores: DataFrame) -> DataFrame:
    """Quality rows ``label, metric, value`` of scored test rows."""
    scored = test_scores.select(F.col("probability").alias("score"), F.col("contratado").alias("label"))
    report = evaluate.classification_report(scored)
    per_class = report.filter(F.col("label").isin("0", "1")).select(
        "label", inline_rows(["metric", "value"], [
            ("precision", F.col("precision")), ("recall", F.col("recall")), ("f1", F.col("f1_score")),
            ("support", F.col("support").cast("double"))]))
    summary = report.filter(F.col("label").isin("accuracy", "macro avg", "weighted avg")).select(
        F.when(F.col("label") == "accuracy", "accuracy").when(F.col("label") == "macro avg", "macro_f1")
        .otherwise("weighted_f1").alias("metric"),
        F.when(F.col("label") == "accuracy", F.col("precision")).otherwise(F.col("f1_score")).alias("value"))
    auc = evaluate.roc_auc(scored).select(F.lit("roc_auc").alias("metric"),
                                          F.coalesce("roc_auc", F.lit(0.0)).alias("value"))
    ap = evaluate.pr_auc(scored).select(F.lit("pr_auc").alias("metric"),
                                        F.coalesce("pr_auc", F.lit(0.0)).alias("value"))
    overall = summary.unionByName(auc).unionByName(ap).select(F.lit("all").alias("label"), "metric", "value")
    return per_class.unionByName(overall)


def train_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the bundle and report test-set quality."""
    result = fit_match_model(spark, data_dir)
    return test_set_quality(spark, spark.read.parquet(result["test_scores"]))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted logistic regression (``-1`` is the intercept)."""
    fitted = bundle.load_model(spark, common.model_path(spark, data_dir))
    return mdl.coefficient_table(spark, fitted)


def score_pairs(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Hire probability of every training row under the model saved at ``model_dir``; fails if there is none.

    Without ``model_dir`` the session's own model is used, trained on first use.
    """
    fitted = bundle.load_model(spark, model_dir or common.model_path(spark, data_dir))
    training = common.stored_training_table(spark, data_dir)
    return mdl.score_rows(training, fitted).select(*ROW_KEY, "probability")


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved bundle reloaded: one row per feature index with block, name and coefficient."""
    path = common.model_path(spark, data_dir)
    return bundle.model_layout(spark, bundle.load_model(spark, path))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables; they start from the training-table
# statement of the preparation jobs.

TOKENS_SQL = ("list_filter(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}_]{{2,}}'), "
              f"lambda t: NOT list_contains([{sql_list(STOP_WORDS)}], t))")

TOKENIZED_TEXTS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL})
SELECT codigo_vaga, prospect_index, 'applicant' AS side, {TOKENS_SQL.format(text="applicant_text_features")} AS tokens FROM t
UNION ALL
SELECT codigo_vaga, prospect_index, 'job' AS side, {TOKENS_SQL.format(text="job_text_features")} AS tokens FROM t
"""

VOCABULARY_SQL = f"""
WITH tok AS ({TOKENIZED_TEXTS_SQL}),
n AS (SELECT count(*) / 2 AS n FROM tok),
terms AS (SELECT side, codigo_vaga, prospect_index, unnest(tokens) AS term FROM tok),
stats AS (SELECT side, term, count(*) AS total_count,
                 count(DISTINCT (codigo_vaga, prospect_index)) AS doc_freq FROM terms GROUP BY side, term),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY side ORDER BY total_count DESC, term) AS r
                       FROM stats) WHERE r <= 5000)
SELECT side, term, CAST(row_number() OVER (PARTITION BY side ORDER BY term) - 1 AS INTEGER) AS term_index,
       total_count, doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf
FROM top, n
"""

TFIDF_SQL = f"""
WITH tok AS ({TOKENIZED_TEXTS_SQL}), v AS ({VOCABULARY_SQL}),
terms AS (SELECT side, codigo_vaga, prospect_index, unnest(tokens) AS term FROM tok),
tf AS (SELECT side, codigo_vaga, prospect_index, term, count(*) AS tf FROM terms GROUP BY ALL),
raw AS (SELECT tf.*, v.term_index, tf.tf * v.idf AS raw FROM tf JOIN v USING (side, term))
SELECT codigo_vaga, prospect_index, side, term, term_index,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY codigo_vaga, prospect_index, side)) AS weight
FROM raw
"""

SKILLS_FOUND_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
s AS (SELECT codigo_vaga, prospect_index,
             list_filter([{sql_list(SKILLS)}], lambda k: contains(lower(applicant_text_features), k)) AS applicant_skills,
             list_filter([{sql_list(SKILLS)}], lambda k: contains(lower(job_text_features), k)) AS job_skills FROM t)
SELECT *, CAST(len(list_intersect(applicant_skills, job_skills)) AS INTEGER) AS common_skills_count FROM s
"""

_CATEGORY_ORDER = ["nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol", "local", "pais",
                   "estado", "regiao"]
CATEGORIES_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
v AS ({" UNION ".join(f"SELECT {i} AS o, '{f}' AS feature, \"{f}\" AS value FROM t" for i, f in enumerate(_CATEGORY_ORDER))})
SELECT feature, value, feature || '_' || value AS feature_name,
       CAST(row_number() OVER (ORDER BY o, value) - 1 AS INTEGER) AS column_index FROM v
"""

CLASS_COUNTS_SQL = f"SELECT contratado, count(*) AS n FROM ({TRAINING_TABLE_SQL}) GROUP BY contratado"

_PAIR_CATEGORIES = [("nivel_profissional", "job"), ("nivel_academico", "job"), ("nivel_ingles", "job"),
                    ("nivel_espanhol", "job"), ("local", "applicant"), ("pais", "job"), ("estado", "job"),
                    ("regiao", "job")]

ONE_HOT_PAIRS_SQL = f"""
WITH c AS ({CATEGORIES_SQL}),
v AS (SELECT * FROM score_requests WHERE len({REQUEST_ERRORS_SQL}) = 0),
e AS (SELECT request_id, job, applicants, generate_subscripts(applicants, 1) AS i FROM v),
p AS (SELECT request_id, CAST(i - 1 AS INTEGER) AS applicant_index, job, applicants[i] AS applicant FROM e),
l AS ({" UNION ALL ".join(
    f"SELECT request_id, applicant_index, '{f}' AS feature, coalesce({side}.\"{f}\", '') AS value FROM p"
    for f, side in _PAIR_CATEGORIES)})
SELECT l.request_id, l.applicant_index, l.feature, c.feature_name, c.column_index
FROM l JOIN c ON c.feature = l.feature AND c.value = l.value
"""
