"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random number.  A source that needs a given
share of its words takes the documents below a threshold, found from
histograms of word counts over hash ranges: the coarse histogram gives the
range in which the budget ends, and only that range is split again.  Nothing
is sorted, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import corpus_table, keep, small

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_REPEATS = 2
RANGE_BITS = 12
LEVELS = 4


def word_count(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source: ``(source, source_size, target)`` from ``(source, size)`` rows.

    The budget is a multiple of all words, shared by the weights, which repeat
    over the sources in code point order with null last.  A target stops at
    ``max_repeats`` times its source's size; what is left over goes to the
    others by weight.  So each source gets its cap or the same amount per unit
    of weight, whichever is less.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1)
    sources = sources.select("source", "source_size", weight.alias("weight")).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats)))
    # In order of cap per weight, a source is capped if its weight's share of what the earlier ones left exceeds its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - (F.sum("cap").over(order) - F.col("cap"))
    level = F.try_divide(left, F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    sources = sources.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    common = F.first(F.when(~F.col("capped"), F.col("level")), ignorenulls=True).over(order)
    return sources.select("source", "source_size",
                          F.when(F.col("capped"), F.col("cap")).otherwise(common * F.col("weight")).alias("target"))


def take_by_threshold(sizes: DataFrame, targets: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row, to ``(key, source, size)`` rows."""
    bits = RANGE_BITS * LEVELS
    rows = sizes.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - bits))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    goals = small(keep(targets.select("source", "source_size", "target", whole.alias("whole"),
                                      (F.col("target") - whole * F.col("source_size")).alias("left"),
                                      F.lit(0).cast("long").alias("threshold")), "mixing/targets"))
    for level in range(LEVELS):
        shift = bits - RANGE_BITS * (level + 1)
        # All rows at first, then only those in the range where the source's budget ends.
        inside = _with_goals(rows, goals).where(
            F.shiftright("_hash", shift + RANGE_BITS) == F.shiftright("threshold", shift + RANGE_BITS))
        ranges = inside.groupBy("source", F.shiftright("_hash", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left"))
        until = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        ranges = ranges.withColumn("until", until)
        last = level == LEVELS - 1
        # Whole ranges that fit are taken; in the last step also the next one if that comes nearer to the target.
        fits = F.col("until") - (F.col("size") / 2 if last else F.lit(0)) <= F.col("left")
        found = ranges.groupBy("source").agg(
            F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("taken"),
            F.min(F.when(~fits, F.col("range"))).alias("next"), F.max("range").alias("top"))
        found = found.select(F.col("source").alias("_source"), "taken",
                             F.shiftleft(F.coalesce("next", F.col("top") + 1), shift).alias("found"))
        goals = small(keep(goals.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"),
            F.coalesce("found", "threshold").alias("threshold")), "mixing/targets"))
    copies = F.col("whole") + (F.col("_hash") < F.col("threshold")).cast("int")
    return _with_goals(rows, goals).withColumn("copies", copies.cast("int")).drop("_hash", "whole", "left", "threshold")


def _with_goals(rows: DataFrame, goals: DataFrame) -> DataFrame:
    named = goals.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", weights: Sequence[float] = WEIGHTS,
                budget: float = BUDGET, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``(id, source, size, source_size, target, copies)``.

    Reads the columns ``source`` and ``text``.  Null sources form a source of
    their own, null texts have size 0, rows that repeat an id are taken or left
    together, and sources without words have target 0.
    """
    sizes = keep(docs.select(id_column, "source", word_count("text").alias("size")), "mixing/sizes")
    return take_by_threshold(sizes, source_targets(sizes, weights, budget, max_repeats), id_column)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words the mix takes from every document, repeats counted."""
    return mix_sources(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
