"""Text, skill and categorical features of training rows and scoring pairs.

Texts repeat a lot: an applicant applies to many jobs and a job's text is the
same for every one of its applications.  So texts are deduplicated first
(keyed by a SHA-256 of the text), tokenised and counted once per distinct
text, and the per-row results are joined back by that key.  The vocabulary
fit weights each distinct text by its number of rows, which gives exactly the
per-row counts.  The dedup aggregation hash-partitions by the text key, so the
per-text term counts and norms that follow need no further shuffle.  A text's
counts stay in one row until they are written, so a task's memory follows the
size of its texts and not the number of their terms.

Sparse features are kept in long form, ``(row key, feature_index, value)``,
with block offsets: applicant TF-IDF, job TF-IDF, one-hot indicators, 31
applicant skill flags, 31 job skill flags and the shared-skill count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.text import find_skills, skills_array, term_counts, tokenize
from talentspark.functions.vocab import CATEGORICAL_FEATURES, SKILLS

ROW_KEY = ["codigo_vaga", "prospect_index"]
SIDE_TEXT = {"applicant": "applicant_text_features", "job": "job_text_features"}
DEFAULT_MAX_FEATURES = 5000
# Separator between feature and value inside a category token; it cannot occur
# in a column name.
CATEGORY_SEP = "\u0001"


def text_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


# ---------------------------------------------------------------- tokenising

def tokenize_texts(training: DataFrame, row_key: Sequence[str] = ROW_KEY) -> DataFrame:
    """One row per training row and side with its token list."""
    parts = [
        training.select(*row_key, F.lit(side).alias("side"), tokenize(F.col(col)).alias("tokens"))
        for side, col in SIDE_TEXT.items()
    ]
    return parts[0].unionByName(parts[1])


def distinct_texts(rows: DataFrame, text_col: str) -> DataFrame:
    """Distinct texts of a column with their row counts: ``text_key, text, rows``."""
    return (rows.groupBy(text_key(F.col(text_col)).alias("text_key"))
            .agg(F.max(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
                 F.count(F.lit(1)).alias("rows")))


def text_term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every token in every distinct text: ``text_key, rows, term, tf``.

    Every text is counted by itself, so no task gathers the terms of its texts.
    """
    return texts.select("text_key", "rows", F.inline(term_counts(F.col("text"))))


# -------------------------------------------------------------- vocabularies

def fit_side_vocabulary(rows: DataFrame, text_col: str, side: str, n_rows: int,
                        max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Top terms of one side by total count (ties by smaller term), indexed alphabetically.

    ``n_rows`` is the number of rows the document frequencies are taken over.
    """
    texts = distinct_texts(rows, text_col)
    counts = text_term_counts(texts)
    stats = (counts.groupBy("term")
             .agg(F.sum(F.col("tf") * F.col("rows")).alias("total_count"),
                  F.sum("rows").alias("doc_freq")))
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    by_term = Window.partitionBy("side").orderBy("term")
    return (top.withColumn("n_rows", F.lit(n_rows))
            .withColumn("side", F.lit(side))
            .withColumn("term_index", (F.row_number().over(by_term) - 1).cast("int"))
            .withColumn("idf", F.log((1 + F.col("n_rows")) / (1 + F.col("doc_freq"))) + 1)
            .select("side", "term", "term_index", F.col("total_count").cast("long"),
                    F.col("doc_freq").cast("long"), "idf"))


def fit_vocabulary(training: DataFrame, max_features: int = DEFAULT_MAX_FEATURES,
                   n_rows: int | None = None) -> DataFrame:
    """Both sides' vocabularies: ``side, term, term_index, total_count, doc_freq, idf``."""
    if n_rows is None:
        n_rows = training.count()
    sides = [fit_side_vocabulary(training, col, side, n_rows, max_features)
             for side, col in SIDE_TEXT.items()]
    return sides[0].unionByName(sides[1])


# -------------------------------------------------------------------- TF-IDF

def text_tfidf(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per distinct text with known terms, the counts of its terms and the length of its TF-IDF vector: ``text_key, counts, norm``.

    ``vocabulary`` holds one side's ``term, term_index, idf``; its size is
    bounded by the vocabulary limit, so it is broadcast.
    """
    raw = F.col("tf") * F.col("idf")
    norms = (text_term_counts(texts).join(F.broadcast(vocabulary.select("term", "idf")), "term")
             .groupBy("text_key").agg(F.sqrt(F.sum(raw * raw)).alias("norm")))
    return texts.select("text_key", term_counts(F.col("text")).alias("counts")).join(norms, "text_key")


def tfidf_features(training: DataFrame, vocabulary: DataFrame,
                   row_key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Per training row, side and vocabulary term, the normalised TF-IDF weight."""
    parts = []
    for side, col in SIDE_TEXT.items():
        known = vocabulary.filter(F.col("side") == side)
        texts = text_tfidf(distinct_texts(training, col), known)
        keyed = training.select(*row_key, text_key(F.col(col)).alias("text_key"))
        parts.append(keyed.join(texts, "text_key").select(*row_key, "norm", F.inline("counts"))
                     .join(F.broadcast(known.select("term", "term_index", "idf")), "term")
                     .select(*row_key, F.lit(side).alias("side"), "term", "term_index",
                             (F.col("tf") * F.col("idf") / F.col("norm")).alias("weight")))
    return parts[0].unionByName(parts[1])


# -------------------------------------------------------------------- skills

def extract_skills(training: DataFrame, skills: Sequence[str] = SKILLS,
                   row_key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Skills found in each side's text and the number they share."""
    return (training.select(*row_key,
                            find_skills(F.col("applicant_text_features"), skills).alias("applicant_skills"),
                            find_skills(F.col("job_text_features"), skills).alias("job_skills"))
            .withColumn("common_skills_count",
                        F.size(F.array_intersect("applicant_skills", "job_skills")).cast("int")))


def skill_demand(job_texts: DataFrame, applicant_texts: DataFrame,
                 skills: Sequence[str] = SKILLS) -> DataFrame:
    """Per skill, how many job texts and how many applicant texts mention it.

    Both inputs have one column ``text`` holding one entity's combined text.
    """
    spark = job_texts.sparkSession

    def per_skill(texts: DataFrame, name: str) -> DataFrame:
        return (texts.select(F.explode(find_skills(F.col("text"), skills)).alias("skill"))
                .groupBy("skill").agg(F.count(F.lit(1)).alias(name)))

    skill_list = spark.createDataFrame([(s, i) for i, s in enumerate(skills)], "skill string, position int")
    return (skill_list.join(per_skill(job_texts, "jobs"), "skill", "left")
            .join(per_skill(applicant_texts, "applicants"), "skill", "left")
            .select("skill", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
                    F.coalesce("applicants", F.lit(0)).cast("long").alias("applicants"),
                    "position"))


# --------------------------------------------------------------- categories

def present_categoricals(df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> list[str]:
    return [f for f in features if f in df.columns]


def unpivot_categories(df: DataFrame, key: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``key..., feature, value`` with NULL as the empty string."""
    stacked = df.select(*key, *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in features])
    return stacked.unpivot(list(key), list(features), "feature", "value")


def fit_categories(training: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One indicator per (feature, value): ``feature, value, feature_name, column_index``.

    Indices run by feature in layout order, then value in code-point order;
    each feature is numbered in its own partition and shifted by the sizes of
    the features before it.
    """
    present = present_categoricals(training, features)
    order = {f: i for i, f in enumerate(present)}
    values = unpivot_categories(training, [], present).distinct()
    order_col = F.create_map(*[x for f in present for x in (F.lit(f), F.lit(order[f]))])
    values = values.withColumn("feature_order", order_col[F.col("feature")])
    sizes = values.groupBy("feature_order").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.withColumn(
        "offset", F.coalesce(F.sum("n").over(Window.orderBy("feature_order")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("feature_order").orderBy("value")
    return (values.withColumn("rank", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets.select("feature_order", "offset")), "feature_order")
            .select("feature", "value",
                    F.concat_ws("_", "feature", "value").alias("feature_name"),
                    (F.col("offset") + F.col("rank")).cast("int").alias("column_index")))


def one_hot_encode(rows: DataFrame, key: Sequence[str], categories: DataFrame) -> DataFrame:
    """Indicators of each row's categories that were seen in the fit; unseen values give none."""
    features = present_categoricals(rows)
    fitted = categories.select("feature", "value", "feature_name", "column_index")
    return (unpivot_categories(rows, key, features)
            .join(fitted, ["feature", "value"])
            .select(*key, "feature", "feature_name", "column_index"))


# ------------------------------------------------------------------ assembly

def assemble_features(training: DataFrame, vocabulary: DataFrame, categories: DataFrame,
                      skills: Sequence[str] = SKILLS, row_key: Sequence[str] = ROW_KEY,
                      sizes: tuple[int, int, int] | None = None) -> DataFrame:
    """Non-zero entries of each row's feature vector: ``row key..., feature_index, value``.

    ``sizes`` gives (applicant terms, job terms, categories) when already
    known; otherwise they are counted from the two tables.
    """
    if sizes is None:
        counts = {r["side"]: r["n"] for r in vocabulary.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        sizes = (counts.get("applicant", 0), counts.get("job", 0), categories.count())
    a_size, j_size, c_size = sizes
    skill_base = a_size + j_size + c_size
    n_skills = len(skills)

    tfidf = tfidf_features(training, vocabulary, row_key)
    text_part = tfidf.select(
        *row_key,
        (F.col("term_index") + F.when(F.col("side") == "job", F.lit(a_size)).otherwise(F.lit(0)))
        .cast("int").alias("feature_index"),
        F.col("weight").alias("value"))
    cat_part = (one_hot_encode(training, row_key, categories)
                .select(*row_key, (F.col("column_index") + a_size + j_size).cast("int").alias("feature_index"),
                        F.lit(1.0).alias("value")))
    found = extract_skills(training, skills, row_key)
    all_skills = skills_array(skills)

    def flags(col: str, base: int) -> DataFrame:
        return found.select(*row_key, F.explode(col).alias("skill")).select(
            *row_key, (F.array_position(all_skills, F.col("skill")) - 1 + base).cast("int").alias("feature_index"),
            F.lit(1.0).alias("value"))

    overlap = (found.filter(F.col("common_skills_count") > 0)
               .select(*row_key, F.lit(skill_base + 2 * n_skills).cast("int").alias("feature_index"),
                       F.col("common_skills_count").cast("double").alias("value")))
    return (text_part.unionByName(cat_part)
            .unionByName(flags("applicant_skills", skill_base))
            .unionByName(flags("job_skills", skill_base + n_skills))
            .unionByName(overlap))
