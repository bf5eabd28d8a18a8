"""From raw documents to token ids: the stages of the corpus pipeline in order.

Every stage takes the session, the documents that the stage before it kept and
the data folder, and returns documents; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from talentspark.llm.language import UNDETERMINED, identify, sample_references
from talentspark.llm.mixing import mix_sources
from talentspark.llm.near_duplicates import keep_one_of_each
from talentspark.llm.passages import remove_repeated_passages
from talentspark.llm.sentencepieces import encode_texts, load_codec
from talentspark.llm.tables import corpus_table, keep


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set every document's language from its text; texts without a letter go.

    If no document has a language to learn from, all languages stay null.
    """
    references = sample_references(docs, F.lit(True))
    if not references:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(None).cast("string")).select(docs.columns)
    found = identify(docs, references)
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each(docs).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that lose all their words go."""
    found = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return found.where("n_removed = 0 or n_removed < n_words").withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    mixed = mix_sources(docs.select("doc_id", "source", "text"))
    taken = keep(mixed.where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"]), "mixing/taken")
    return docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(taken, "doc_id").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), load_codec()).drop("text")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_to_weights),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
