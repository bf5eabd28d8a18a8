"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the ``SKETCH_SIZE`` smallest distinct 64-bit shingle
hashes, written in base64.  Two fingerprints merge into that of both texts
together, and estimate how alike the texts are, how much of one lies in the
other, and how many distinct shingles a text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from talentspark.llm.words import shingles, word_slices

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Text fingerprinted at once; the arrays made for it take up to about a hundred times as much memory.
TEXT_BYTES = 400_000


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def sketches(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> list[str]:
    """Fingerprints of a column of texts; texts without words, nulls included, have an empty one."""
    out = []
    for i, j, words in word_slices(texts, TEXT_BYTES):
        hashes, offsets = shingles(words, shingle_words)
        out += [encode(np.unique(hashes[offsets[k]:offsets[k + 1]])[:size]) for k in range(j - i)]
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of all distinct shingles that both texts have; two empty texts are alike."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True).sum() / len(both))


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles, exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2.0 ** 64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's distinct shingles that the second has too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size))


def add_fingerprints(docs: DataFrame, columns: Mapping[str, str],
                     likenesses: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps a text column to the name of its fingerprint.

    ``likenesses`` maps the name of a new column to the two fingerprints whose
    estimated resemblance it holds.  Both are made in one pass, so a task needs only
    one Python process.
    """
    likenesses = dict(likenesses or {})
    rest = [c for c in docs.columns if c not in columns]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField(c, T.StringType()) for c in columns.values()]
                          + [T.StructField(c, T.DoubleType()) for c in likenesses])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: sketches(batch.column(c)) for c, name in columns.items()}
            alike = [pa.array([resemblance(decode(x), decode(y)) for x, y in zip(made[a], made[b])], pa.float64())
                     for a, b in likenesses.values()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.array(m, pa.string()) for m in made.values()]
                                             + alike, schema.names)
    return docs.mapInArrow(run, schema)


def merge_fingerprints(docs: DataFrame, by: str, fingerprint: str = "fingerprint", parts: int = 64) -> DataFrame:
    """One fingerprint per group, as if all its texts were one: ``(by, fingerprint)``.

    Groups are merged in ``parts`` parts first, so that a large one is shared between tasks.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for group, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[group] = merge(found.get(group, np.zeros(0, np.uint64)), decode(value))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa_type), pa.array([encode(v) for v in found.values()])],
                                             [by, "fingerprint"])

    rows = docs.select(F.col(by), F.col(fingerprint).alias("fingerprint"))
    pa_type = to_arrow_type(rows.schema[0].dataType)
    schema = T.StructType([rows.schema[0], T.StructField("fingerprint", T.StringType())])
    return rows.mapInArrow(merged, schema).repartition(parts, by).mapInArrow(merged, schema)
