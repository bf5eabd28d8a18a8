"""Exact top-k inner products with an impact-ordered index.

Vectors of whole numbers are kept in blocks.  In a block every dimension lists
its vectors by quantised value, one segment per value.  A query adds up the
segments from the largest contribution to the smallest, and stops as soon as
the bounds prove that no other vector can enter the top k; the vectors that
still might are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import corpus_table, keep

BLOCK_VECTORS = 16_384
QUERY_BLOCK = 512
QUANTUM = 16
CHECKS = 8


class ImpactIndex:
    """The posting segments of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, quantum: int = QUANTUM):
        self.ids, self.vectors, self.quantum = ids, vectors.astype(np.float64), quantum
        levels = np.floor_divide(vectors, quantum)
        self.postings, dimension, value = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable")
            found, starts = np.unique(levels[order, d], return_index=True)
            self.postings += np.split(order, starts[1:])
            dimension += [d] * len(found)
            value += found.tolist()
        self.dimension = np.array(dimension, np.int64)
        # A segment's vectors lie within half a quantum of its middle.
        self.middle = np.array(value, np.float64) * quantum + (quantum - 1) / 2

    def top(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best vectors other than ``own_id``, ties to the smaller id."""
        impact = self.middle * query[self.dimension]
        order = np.argsort(-np.abs(impact), kind="stable")
        slack = np.abs(query).sum() * (self.quantum - 1) / 2
        partial = np.zeros(len(self.ids))
        others = self.ids != own_id
        keep_count = min(k, int(others.sum()))
        if not keep_count:
            return self.ids[:0], partial[:0]
        possible = np.flatnonzero(others)
        for part in range(CHECKS):
            begin, end = len(order) * part // CHECKS, len(order) * (part + 1) // CHECKS
            for segment in order[begin:end]:
                partial[self.postings[segment]] += impact[segment]
            # What the segments still to come can add to or take from a vector, at most one per dimension.
            high, low = np.zeros(len(query)), np.zeros(len(query))
            np.maximum.at(high, self.dimension[order[end:]], impact[order[end:]])
            np.minimum.at(low, self.dimension[order[end:]], impact[order[end:]])
            scores = partial[possible]
            floor = np.partition(scores, -keep_count)[-keep_count] + low.sum() - slack
            possible = possible[scores + high.sum() + slack >= floor]
            if len(possible) <= 4 * k:
                break
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(id, vector, width)`` with components ``floor(scale * x)``; vectors that are null or hold a null,
    NaN or infinite component are left out, and so are empty ones and rows without an id."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.size(vector_column).alias("width"))


def top_matches(vectors: DataFrame, is_query: Column, k: int, block_vectors: int = BLOCK_VECTORS,
                query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k best inner products of every query among all other rows: ``(query_id, rank, id, score)``.

    ``vectors`` is ``(id, vector, width)`` with whole components and unique ids;
    a query meets the vectors of its own width.  Queries with fewer than k
    others get them all.  Index blocks and query blocks have a fixed size, and a
    task holds one of each, so memory does not depend on the number of rows.
    """
    vectors = keep(vectors, "vector-search/vectors")
    counts = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    blocks, query_blocks = -(-counts["all"] // block_vectors) or 1, -(-counts["queries"] // query_block) or 1
    indexed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("part", F.explode(
        F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn("query", F.lit(False))
    asking = vectors.where(is_query).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn("query", F.lit(True))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        queries, held = group[group["query"]], group[~group["query"]]
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)]
        if len(held) and len(queries):
            index = ImpactIndex(held["id"].to_numpy(), np.stack(held["vector"].to_numpy()))
            for query_id, vector in zip(queries["id"], queries["vector"]):
                ids, scores = index.top(np.asarray(vector, np.float64), k, query_id)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found, ignore_index=True)

    found = indexed.unionByName(asking.select(indexed.columns)).groupBy("width", "block", "part").applyInPandas(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_matches(vectors, F.col("id") % every == 0, k).withColumnRenamed("id", "vec_id")
