"""The most similar jobs by the words of their texts, exactly and in bounded memory.

Jobs with the same text are compared once.  The texts of all jobs and those of
the jobs to be found are cut into blocks of bounded size, and every pair of
blocks is one task's work: it indexes one block by term, looks the other one up
in it, and passes on only the best few of each text.  Work grows with the number
of distinct texts times that of distinct texts to be found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.operators.features import distinct_texts, text_key, text_term_counts

# Term weights in one block; each takes 16 bytes.
BLOCK_ENTRIES = 1_000_000
PLACES = 6


def text_vectors(jobs: DataFrame) -> DataFrame:
    """Unit-length weights of all terms of every distinct text: ``text_key, terms, weights``.

    A term weighs its count times its smoothed inverse document frequency over
    the jobs.  Terms are numbers, in ascending order.  Texts without a term are
    left out.
    """
    n_jobs = jobs.count()
    counts = text_term_counts(distinct_texts(jobs, "text"))
    terms = (counts.groupBy("term").agg(F.sum("rows").alias("found_in"))
             .select("term", F.monotonically_increasing_id().alias("number"),
                     (F.log((1 + F.lit(n_jobs)) / (1 + F.col("found_in"))) + 1).alias("idf")).checkpoint())
    entry = F.struct("number", (F.col("tf") * F.col("idf")).alias("weight"))
    vectors = counts.join(terms, "term").groupBy("text_key").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    norm = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    return vectors.withColumn("norm", norm).select(
        "text_key", F.col("entries.number").alias("terms"),
        F.transform("entries", lambda e: e["weight"] / F.col("norm")).alias("weights"))


def best_of_block(texts: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` texts of ``block`` most like each of ``texts``; ties go to the smaller ``first_job``."""
    block = block.sort_values("first_job", ignore_index=True)
    numbers = np.concatenate(block["other_terms"].to_list())
    order = np.argsort(numbers, kind="stable")
    owners = np.repeat(np.arange(len(block)), block["other_terms"].map(len))[order]
    weights = np.concatenate(block["other_weights"].to_list())[order]
    known, starts, lengths = np.unique(numbers[order], return_index=True, return_counts=True)

    places, likenesses = [], []
    for terms, own in zip(texts["terms"], texts["weights"]):
        place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        shared = known[place] == terms
        place, own = place[shared], own[shared]
        # Positions of all entries of the shared terms, one run after the other.
        runs = lengths[place]
        entries = np.arange(runs.sum()) + np.repeat(starts[place] - np.cumsum(runs) + runs, runs)
        likeness = np.bincount(owners[entries], weights[entries] * np.repeat(own, runs), len(block)).round(PLACES)
        bar = np.partition(likeness, -k)[-k] if len(block) > k else 0.0
        kept = np.flatnonzero((likeness > 0) & (likeness >= bar))
        kept = kept[np.argsort(-likeness[kept], kind="stable")][:k]
        places.append(kept)
        likenesses.append(likeness[kept])
    return pd.DataFrame({"text_key": np.repeat(texts["text_key"].to_numpy(object), [len(p) for p in places]),
                         "other_key": block["other_key"].to_numpy(object)[np.concatenate(places)],
                         "likeness": np.concatenate(likenesses)})


def similar_jobs(jobs: DataFrame, outcomes: DataFrame, k: int = 10) -> DataFrame:
    """For every job, the ``k`` most similar other jobs that led to a hire.

    ``jobs`` holds ``codigo_vaga, text``; ``outcomes`` holds ``codigo_vaga,
    n_applications, n_hired``.  Likeness is the cosine of the texts' term weights,
    rounded to six places; jobs that share no term are never similar.  Ties go to
    the smaller ``codigo_vaga``.
    """
    vectors = text_vectors(jobs).checkpoint()
    keyed = jobs.select("codigo_vaga", text_key(F.col("text")).alias("text_key"))
    # A job may find itself first, so one more than k is kept at every step.
    in_text = Window.partitionBy("text_key").orderBy("codigo_vaga")
    hired = (keyed.join(outcomes.where("n_hired > 0"), "codigo_vaga")
             .withColumn("place", F.row_number().over(in_text)).where(F.col("place") <= k + 1).checkpoint())
    wanted = vectors.join(hired.where("place = 1").select("text_key", F.col("codigo_vaga").alias("first_job")), "text_key") \
        .select(F.col("text_key").alias("other_key"), F.col("terms").alias("other_terms"),
                F.col("weights").alias("other_weights"), "first_job")

    def blocks(table: DataFrame, terms: str) -> int:
        return 1 + (table.agg(F.sum(F.size(terms))).first()[0] or 0) // BLOCK_ENTRIES

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    n_texts, n_wanted = blocks(vectors, "terms"), blocks(wanted, "other_terms")
    texts = vectors.select("*", F.pmod(F.xxhash64("text_key"), F.lit(n_texts)).cast("int").alias("a"), every(n_wanted).alias("b"))
    wanted = wanted.select("*", F.pmod(F.xxhash64("other_key"), F.lit(n_wanted)).cast("int").alias("b"), every(n_texts).alias("a"))

    def compare(texts: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if texts.empty or block.empty:
            return pd.DataFrame({"text_key": [], "other_key": [], "likeness": []}, dtype=object)
        return best_of_block(texts, block, k + 1)

    pairs = texts.groupBy("a", "b").cogroup(wanted.groupBy("a", "b")).applyInPandas(
        compare, "text_key string, other_key string, likeness double")
    best = Window.partitionBy("text_key").orderBy(F.desc("likeness"), "codigo_vaga")
    per_text = (pairs.join(hired.withColumnRenamed("text_key", "other_key"), "other_key")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
                .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
                    "rank", F.col("codigo_vaga").alias("similar_vaga"), "likeness", "n_applications", "n_hired"))).alias("similar")))
    others = F.slice(F.filter("similar", lambda s: s["similar_vaga"] != F.col("codigo_vaga")), 1, k)
    return (keyed.join(per_text, "text_key").select("codigo_vaga", F.posexplode(others).alias("place", "s"))
            .select("codigo_vaga", (F.col("place") + 1).alias("rank"), "s.similar_vaga", "s.likeness",
                    "s.n_applications", "s.n_hired"))
