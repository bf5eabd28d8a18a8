"""Split, class weights, logistic-regression training and scoring.

The fitted model is a handful of small tables - two vocabularies with idf,
the one-hot layout, the skill list and one coefficient per feature - whose
sizes are fixed by the fit (at most ``2 * max_features + categories + 63``
entries).  That bounded state is all that ever reaches the driver.

Scoring never builds pair-level vectors.  Only the shared-skill count depends
on both sides, so the margin factors as::

    z = b + a(applicant text) + j(job text) + categories + w_overlap * |A & J|

``a`` and ``j`` are computed once per distinct text and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, Normalizer,
                                VectorAssembler)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentspark.functions.text import find_skills, term_counts, tokenize
from talentspark.functions.vocab import SKILLS
from talentspark.operators.features import CATEGORY_SEP, ROW_KEY, text_key

# Above this many categories the one-hot coefficients are joined instead of
# being inlined as a map literal.
CATEGORY_MAP_LIMIT = 20_000
MODEL_VERSION = "1.0"
# Training rows per task: fewer cost more to schedule than to work through, more may not fit in memory.
ROWS_PER_TASK = (5_000, 100_000)


# --------------------------------------------------------------------- split

def _flip(h: Column) -> Column:
    """Map signed 64-bit order onto unsigned order so the top bits bucket by rank."""
    return h.bitwiseXOR(F.lit(-9223372036854775808))


def split_quotas(label_counts: dict, test_share: float) -> dict:
    """Test rows per label: each within 1 of its share, summing to ceil(share * n)."""
    n = sum(label_counts.values())
    n_test = math.ceil(test_share * n - 1e-12)
    base = {k: math.floor(test_share * v + 1e-12) for k, v in label_counts.items()}
    rest = n_test - sum(base.values())
    by_fraction = sorted(label_counts, key=lambda k: (-(test_share * label_counts[k] - base[k]), str(k)))
    for k in by_fraction[:rest]:
        base[k] += 1
    return base


def stratified_split(rows: DataFrame, label: str = "contratado", test_share: float = 0.2,
                     seed: int = 42, key: Sequence[str] = ROW_KEY, n_buckets_log2: int = 10) -> DataFrame:
    """Seeded train/test split keeping each label's share; stable under repartitioning.

    Rows are ordered by a seeded hash of their key within their label, and the
    first quota rows are the test set.  The order is cut into hash buckets:
    whole buckets below or above the quota need no ranking, and only the
    rows of the one bucket that straddles it are ranked, in their own
    partition, so no label is ever gathered into one task.
    """
    spark = rows.sparkSession
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    stratify = len(counts) > 0 and min(counts.values()) >= 2
    group = F.col(label) if stratify else F.lit(0)
    quotas = split_quotas(counts if stratify else {0: sum(counts.values())}, test_share)

    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    shift = 64 - n_buckets_log2
    hashed = rows.withColumn("_group", group).withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(_flip(F.col("_h")), shift))
    bucket_counts = (hashed.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("n"))
                     .orderBy("_group", "_bucket").collect())
    offsets, running = [], {}
    for r in bucket_counts:
        start = running.get(r["_group"], 0)
        offsets.append((r["_group"], r["_bucket"], start, quotas.get(r["_group"], 0)))
        running[r["_group"]] = start + r["n"]
    offset_df = spark.createDataFrame(offsets, "_group long, _bucket long, _offset long, _quota long") \
        if offsets else spark.createDataFrame([], "_group long, _bucket long, _offset long, _quota long")
    placed = hashed.withColumn("_group", F.col("_group").cast("long")).join(
        F.broadcast(offset_df), ["_group", "_bucket"])
    n_in_bucket = {(r["_group"], r["_bucket"]): r["n"] for r in bucket_counts}
    straddling = [(g, b) for g, b, start, q in offsets if start < q < start + n_in_bucket[(g, b)]]
    straddle_df = spark.createDataFrame(straddling, "_group long, _bucket long") if straddling else None

    out_cols = [*key, label]
    whole = placed.select(*out_cols, "_group", "_bucket",
                          F.when(F.col("_offset") >= F.col("_quota"), "train")
                          .otherwise("test").alias("_whole"),
                          "_offset", "_quota", "_h")
    if straddle_df is None:
        return whole.select(*out_cols, F.col("_whole").alias("split"))
    marked = whole.join(F.broadcast(straddle_df.withColumn("_straddles", F.lit(True))),
                        ["_group", "_bucket"], "left")
    simple = marked.filter(F.col("_straddles").isNull()).select(*out_cols, F.col("_whole").alias("split"))
    order = Window.partitionBy("_group", "_bucket").orderBy("_h", *key)
    ranked = (marked.filter(F.col("_straddles"))
              .withColumn("_rank", F.col("_offset") + F.row_number().over(order))
              .select(*out_cols, F.when(F.col("_rank") <= F.col("_quota"), "test")
                      .otherwise("train").alias("split")))
    return simple.unionByName(ranked)


def class_weights(train_rows: DataFrame, label: str = "contratado") -> DataFrame:
    """``n / (labels * n_label)`` per label present in the train rows."""
    counts = train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.agg(F.sum("n_rows").alias("total"), F.count(F.lit(1)).alias("labels")).first()
    total, labels = (totals["total"] or 0), (totals["labels"] or 0)
    return counts.select(label, F.col("n_rows").cast("long"),
                         (F.lit(float(total)) / (F.lit(labels) * F.col("n_rows"))).alias("weight"))


# --------------------------------------------------------------------- model

@dataclass(frozen=True)
class MatchModel:
    """A fitted model: vocabularies, one-hot layout, skills and coefficients."""

    applicant_vocab: tuple  # ((term, idf), ...) in index order
    job_vocab: tuple
    categories: tuple       # ((feature, value), ...) in column order
    skills: tuple = tuple(SKILLS)
    coefficients: tuple = field(default=())
    intercept: float = 0.0
    version: str = MODEL_VERSION

    @property
    def sizes(self) -> dict:
        a, j, c, s = len(self.applicant_vocab), len(self.job_vocab), len(self.categories), len(self.skills)
        return {"applicant_terms": a, "job_terms": j, "categories": c, "skills": s,
                "features": a + j + c + 2 * s + 1}

    @property
    def n_features(self) -> int:
        return self.sizes["features"]

    def offsets(self) -> dict:
        a, j, c, s = len(self.applicant_vocab), len(self.job_vocab), len(self.categories), len(self.skills)
        return {"applicant": 0, "job": a, "categories": a + j, "applicant_skills": a + j + c,
                "job_skills": a + j + c + s, "overlap": a + j + c + 2 * s}

    def with_coefficients(self, coefficients: Sequence[float], intercept: float) -> "MatchModel":
        return MatchModel(self.applicant_vocab, self.job_vocab, self.categories, self.skills,
                          tuple(float(c) for c in coefficients), float(intercept), self.version)

    def categorical_features(self) -> list[str]:
        seen = []
        for feature, _ in self.categories:
            if feature not in seen:
                seen.append(feature)
        return seen

    # -- small model tables, for broadcast joins and for saving
    def vocabulary_table(self, spark: SparkSession, side: str) -> DataFrame:
        vocab = self.applicant_vocab if side == "applicant" else self.job_vocab
        base = self.offsets()[side]
        coefs = self.coefficients or (0.0,) * self.n_features
        rows = [(t, i, float(idf), coefs[base + i]) for i, (t, idf) in enumerate(vocab)]
        return spark.createDataFrame(rows, "term string, term_index int, idf double, coefficient double")

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        """Both vocabularies as ``side, term, term_index, idf``."""
        rows = [("applicant", t, i, float(idf)) for i, (t, idf) in enumerate(self.applicant_vocab)] + \
               [("job", t, i, float(idf)) for i, (t, idf) in enumerate(self.job_vocab)]
        return spark.createDataFrame(rows, "side string, term string, term_index int, idf double")

    def categories_table(self, spark: SparkSession) -> DataFrame:
        base = self.offsets()["categories"]
        coefs = self.coefficients or (0.0,) * self.n_features
        rows = [(f, v, f"{f}_{v}", i, coefs[base + i]) for i, (f, v) in enumerate(self.categories)]
        return spark.createDataFrame(
            rows, "feature string, value string, feature_name string, column_index int, coefficient double")

    def skill_coefficients(self, side: str) -> dict:
        base = self.offsets()[f"{side}_skills"]
        return {s: self.coefficients[base + i] for i, s in enumerate(self.skills)}


def layout_from_fit(vocabulary: DataFrame, categories: DataFrame, skills: Sequence[str] = SKILLS) -> MatchModel:
    """Collect a fitted layout (bounded by the vocabulary limit and category count)."""
    vocab = {"applicant": [], "job": []}
    for r in vocabulary.select("side", "term", "term_index", "idf").orderBy("side", "term_index").collect():
        vocab[r["side"]].append((r["term"], r["idf"]))
    cats = [(r["feature"], r["value"]) for r in
            categories.select("feature", "value", "column_index").orderBy("column_index").collect()]
    return MatchModel(tuple(vocab["applicant"]), tuple(vocab["job"]), tuple(cats), tuple(skills))


# ------------------------------------------------------------ vector features

def category_tokens(model: MatchModel) -> Column:
    return F.array(*[F.concat(F.lit(f + CATEGORY_SEP), F.coalesce(F.col(f), F.lit("")))
                     for f in model.categorical_features()])


def feature_vectors(rows: DataFrame, model: MatchModel, output: str = "features") -> DataFrame:
    """Add the assembled sparse feature vector of each row, in the model's layout.

    Every step is a JVM-side transformer applied row by row, so this needs no
    shuffle: token counts through the fitted vocabularies, idf scaling, L2
    normalisation per side, binary one-hot and skill indicators.
    """
    df = rows.select(
        "*",
        tokenize(F.col("applicant_text_features")).alias("_a_tokens"),
        tokenize(F.col("job_text_features")).alias("_j_tokens"),
        category_tokens(model).alias("_c_tokens"),
        find_skills(F.col("applicant_text_features"), model.skills).alias("_a_skills"),
        find_skills(F.col("job_text_features"), model.skills).alias("_j_skills"),
    ).withColumn("_overlap", F.size(F.array_intersect("_a_skills", "_j_skills")).cast("double"))
    inputs = []
    for prefix, vocab in (("_a", model.applicant_vocab), ("_j", model.job_vocab)):
        if not vocab:
            continue
        cv = CountVectorizerModel.from_vocabulary([t for t, _ in vocab], inputCol=f"{prefix}_tokens",
                                                  outputCol=f"{prefix}_tf")
        ep = ElementwiseProduct(scalingVec=Vectors.dense([idf for _, idf in vocab]),
                                inputCol=f"{prefix}_tf", outputCol=f"{prefix}_tfidf")
        norm = Normalizer(p=2.0, inputCol=f"{prefix}_tfidf", outputCol=f"{prefix}_vec")
        df = norm.transform(ep.transform(cv.transform(df)))
        inputs.append(f"{prefix}_vec")
    if model.categories:
        vocab = [f + CATEGORY_SEP + v for f, v in model.categories]
        df = CountVectorizerModel.from_vocabulary(vocab, inputCol="_c_tokens", outputCol="_c_vec",
                                                  binary=True).transform(df)
        inputs.append("_c_vec")
    for prefix in ("_a", "_j"):
        df = CountVectorizerModel.from_vocabulary(list(model.skills), inputCol=f"{prefix}_skills",
                                                  outputCol=f"{prefix}_s_vec", binary=True).transform(df)
        inputs.append(f"{prefix}_s_vec")
    inputs.append("_overlap")
    out = VectorAssembler(inputCols=inputs, outputCol=output).transform(df)
    return out.select(*rows.columns, output)


def train_logistic_regression(vectors: DataFrame, model: MatchModel, label: str = "contratado",
                              weight: str = "weight", max_iter: int = 1000, tol: float = 1e-6,
                              total_weight: float | None = None, c: float = 1.0) -> MatchModel:
    """Fit ``c * sum_i w_i log(1 + exp(-y_i z_i)) + 0.5 ||beta||^2`` (intercept free).

    MLlib minimises the weighted mean loss plus ``regParam/2 ||beta||^2``, so
    ``regParam = 1 / (c * sum(w))`` gives the same optimum.  Features are not
    standardised.  Only label, weight and vector are cached, once, and every
    L-BFGS pass is one Spark job over them; small tables are left to few tasks.
    ``total_weight`` saves a pass when known.  Balanced weights add up to the
    number of rows, so it also tells the size of the table.
    """
    if total_weight is None:
        total_weight = vectors.agg(F.sum(weight)).first()[0]
    # Feature vectors are costly to rebuild (tokenising, counting); build them once.
    narrow = vectors.select(F.col(label).cast("double").alias("_label"), F.col(weight).cast("double").alias("_weight"), "features")
    fewest, most = (math.ceil(total_weight / n) for n in reversed(ROWS_PER_TASK))
    narrow = narrow.repartition(max(fewest, min(most, vectors.sparkSession.sparkContext.defaultParallelism))).cache()
    lr = LogisticRegression(featuresCol="features", labelCol="_label", weightCol="_weight",
                            regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    fitted = lr.fit(narrow)
    narrow.unpersist()
    return model.with_coefficients(fitted.coefficients.toArray().tolist(), fitted.intercept)


def weighted_vectors(rows: DataFrame, layout: MatchModel, label: str = "contratado") -> DataFrame:
    """Label, balanced class weight and feature vector of every row."""
    weights = class_weights(rows, label).checkpoint()
    weighted = rows.join(F.broadcast(weights.select(label, "weight")), label)
    return feature_vectors(weighted, layout).select(label, "weight", "features")


def fit_weighted(rows: DataFrame, layout: MatchModel, label: str = "contratado", c: float = 1.0) -> MatchModel:
    """Fit the classifier on all of ``rows`` with balanced class weights, which add up to the number of rows."""
    return train_logistic_regression(weighted_vectors(rows, layout, label), layout, label, total_weight=rows.count(), c=c)


def coefficient_table(spark: SparkSession, model: MatchModel) -> DataFrame:
    rows = [(i, c) for i, c in enumerate(model.coefficients)] + [(-1, model.intercept)]
    return spark.createDataFrame(rows, "feature_index int, coefficient double")


# ------------------------------------------------------------------- scoring

def _map_literal(pairs: dict) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(float(v)))])


def text_contributions(rows: DataFrame, text_col: str, model: MatchModel, side: str) -> DataFrame:
    """Per distinct text: its TF-IDF and skill-flag part of the margin and its skills.

    Output ``text_key, score, skills``.  The vocabulary table is bounded by
    the fit, so it is broadcast.
    """
    spark = rows.sparkSession
    texts = (rows.groupBy(text_key(F.col(text_col)).alias("text_key"))
             .agg(F.max(F.coalesce(F.col(text_col), F.lit(""))).alias("text")))
    vocab = model.vocabulary_table(spark, side)
    terms = (texts.select("text_key", F.inline(term_counts(F.col("text"))))
             .join(F.broadcast(vocab), "term")
             .withColumn("raw", F.col("tf") * F.col("idf"))
             .groupBy("text_key")
             .agg(F.sum(F.col("raw") * F.col("coefficient")).alias("num"),
                  F.sum(F.col("raw") * F.col("raw")).alias("den")))
    skill_coef = _map_literal(model.skill_coefficients(side))
    with_skills = texts.select("text_key", find_skills(F.col("text"), model.skills).alias("skills"))
    return (with_skills.join(terms, "text_key", "left")
            .select("text_key", "skills",
                    (F.coalesce(F.col("num") / F.sqrt("den"), F.lit(0.0))
                     + F.aggregate(F.col("skills"), F.lit(0.0), lambda acc, s: acc + skill_coef[s]))
                    .alias("score")))


def category_contribution(rows: DataFrame, key: Sequence[str], model: MatchModel) -> tuple[DataFrame, Column | None]:
    """Add the one-hot part of the margin; unseen values contribute nothing."""
    base = model.offsets()["categories"]
    features = [f for f in model.categorical_features() if f in rows.columns]
    if not features:
        return rows, F.lit(0.0)
    if len(model.categories) <= CATEGORY_MAP_LIMIT:
        coef = _map_literal({f + CATEGORY_SEP + v: model.coefficients[base + i]
                             for i, (f, v) in enumerate(model.categories)})
        parts = [F.coalesce(coef[F.concat(F.lit(f + CATEGORY_SEP), F.coalesce(F.col(f), F.lit("")))],
                            F.lit(0.0)) for f in features]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return rows, total
    table = model.categories_table(rows.sparkSession)
    stacked = rows.select(*key, *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in features]) \
        .unpivot(list(key), features, "feature", "value")
    sums = (stacked.join(table, ["feature", "value"])
            .groupBy(*key).agg(F.sum("coefficient").alias("_cat_score")))
    return rows.join(sums, list(key), "left"), F.coalesce(F.col("_cat_score"), F.lit(0.0))


def score_rows(rows: DataFrame, model: MatchModel, key: Sequence[str] = ROW_KEY,
               output: str = "probability") -> DataFrame:
    """Hire probability of every row; a row without features gets the intercept alone.

    ``rows`` holds ``applicant_text_features``, ``job_text_features`` and the
    categorical columns of the model (missing ones count as unseen).
    """
    a = text_contributions(rows, "applicant_text_features", model, "applicant") \
        .withColumnRenamed("text_key", "_a_key").withColumnRenamed("score", "_a_score") \
        .withColumnRenamed("skills", "_a_skills")
    j = text_contributions(rows, "job_text_features", model, "job") \
        .withColumnRenamed("text_key", "_j_key").withColumnRenamed("score", "_j_score") \
        .withColumnRenamed("skills", "_j_skills")
    keyed = (rows.withColumn("_a_key", text_key(F.col("applicant_text_features")))
             .withColumn("_j_key", text_key(F.col("job_text_features"))))
    keyed, cat_score = category_contribution(keyed, key, model)
    w_overlap = model.coefficients[model.offsets()["overlap"]]
    joined = keyed.join(a, "_a_key").join(j, "_j_key")
    margin = (F.lit(model.intercept) + F.col("_a_score") + F.col("_j_score") + cat_score
              + F.lit(w_overlap) * F.size(F.array_intersect("_a_skills", "_j_skills")))
    return joined.select(*rows.columns, (1.0 / (1.0 + F.exp(-margin))).alias(output))


def score_long_features(features: DataFrame, rows: DataFrame, coefficients: DataFrame,
                        key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Score from long-form features and a coefficient table (``feature_index -1`` = intercept)."""
    intercept = coefficients.filter(F.col("feature_index") == -1).first()["coefficient"]
    sums = (features.join(F.broadcast(coefficients.filter(F.col("feature_index") >= 0)), "feature_index")
            .groupBy(*key).agg(F.sum(F.col("value") * F.col("coefficient")).alias("_dot")))
    margin = F.lit(intercept) + F.coalesce(F.col("_dot"), F.lit(0.0))
    return (rows.select(*key).join(sums, list(key), "left")
            .select(*key, (1.0 / (1.0 + F.exp(-margin))).alias("probability")))
