"""Why an applicant stands where they do: the features that moved a score most.

A feature's contribution is its coefficient times the pair's value for it.
Most features belong to the applicant's text alone, so each distinct text
keeps a short list of its strongest ones, and a pair only adds its own two: the
applicant's place and the number of skills shared with the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentspark.functions.text import find_skills, tokenize
from talentspark.operators.features import text_key
from talentspark.operators.model import MatchModel

REASONS = 5
REASON = "struct<weight: double, feature_index: int, name: string, contribution: double>"


def _reason(index: Column, name: Column, contribution: Column) -> Column:
    """Ascending order puts the largest effect first, equal ones by feature."""
    return F.struct((-F.abs(contribution)).alias("weight"), index.cast("int").alias("feature_index"), name.alias("name"),
                    contribution.cast("double").alias("contribution"))


def _strongest(reasons: Column, count: int) -> Column:
    return F.slice(F.sort_array(F.filter(reasons, lambda r: r["contribution"] != 0)), 1, count)


def text_reasons(texts: DataFrame, model: MatchModel, count: int = REASONS) -> DataFrame:
    """Per distinct applicant text ``(text_key, text)``: its skills and its strongest terms and skill flags."""
    offsets = model.offsets()
    vocabulary = F.broadcast(model.vocabulary_table(texts.sparkSession, "applicant"))
    terms = (texts.select("text_key", F.explode(tokenize(F.col("text"))).alias("term"))
             .groupBy("text_key", "term").agg(F.count("*").alias("tf")).join(vocabulary, "term")
             .withColumn("raw", F.col("tf") * F.col("idf")))
    # A text has at most as many known terms as the vocabulary.
    weighted = terms.groupBy("text_key").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"), F.collect_list(
        F.struct("term_index", "term", (F.col("raw") * F.col("coefficient")).alias("part"))).alias("terms"))
    of_terms = F.transform("terms", lambda t: _reason(t["term_index"] + offsets["applicant"], t["term"], t["part"] / F.col("norm")))
    weights = model.skill_coefficients("applicant")
    of_skills = F.filter(F.array(*[
        F.when(F.array_contains("skills", skill), _reason(F.lit(offsets["applicant_skills"] + i), F.lit(f"applicant_has_{skill}"),
                                                          F.lit(weights[skill])))
        for i, skill in enumerate(model.skills)]), lambda r: r.isNotNull())
    skills = texts.select("text_key", find_skills(F.col("text"), model.skills).alias("skills"))
    return skills.join(weighted, "text_key", "left").select("text_key", "skills", _strongest(
        F.concat(F.coalesce(of_terms, F.array().cast(f"array<{REASON}>")), of_skills), count).alias("reasons"))


def explain_pairs(pairs: DataFrame, model: MatchModel, key: list[str], count: int = REASONS) -> DataFrame:
    """The ``count`` largest contributions of every pair: ``key, reason, feature_index, name, contribution``.

    ``pairs`` has both texts and ``local``.  Only features that depend on the
    applicant count, and only those that are not zero.  Joins carry keys of the
    texts, never the texts.
    """
    offsets = model.offsets()
    sides = {"a": "applicant_text_features", "j": "job_text_features"}
    narrow = pairs.select(*key, "local", *[text_key(F.col(column)).alias(f"{side}_key") for side, column in sides.items()])
    texts = {side: pairs.groupBy(text_key(F.col(column)).alias("text_key")).agg(F.max(F.coalesce(column, F.lit(""))).alias("text"))
             for side, column in sides.items()}
    applicants = text_reasons(texts["a"], model, count).toDF("a_key", "a_skills", "reasons")
    jobs = texts["j"].select(F.col("text_key").alias("j_key"), find_skills(F.col("text"), model.skills).alias("j_skills"))
    places = [(value, offsets["categories"] + i, f"{feature}_{value}", model.coefficients[offsets["categories"] + i])
              for i, (feature, value) in enumerate(model.categories) if feature == "local"]
    places = pairs.sparkSession.createDataFrame(places, "local string, place_index int, place string, place_weight double")
    shared = F.size(F.array_intersect("a_skills", "j_skills")) * F.lit(model.coefficients[offsets["overlap"]])
    own = F.array(_reason(F.lit(offsets["overlap"]), F.lit("common_skills_count"), shared),
                  _reason(F.col("place_index"), F.col("place"), F.coalesce("place_weight", F.lit(0.0))))
    explained = narrow.join(applicants, "a_key").join(jobs, "j_key").join(places, "local", "left")
    return explained.select(*key, F.posexplode(_strongest(F.concat("reasons", own), count)).alias("at", "r")).select(
        *key, (F.col("at") + 1).alias("reason"), "r.feature_index", "r.name", "r.contribution")
