"""Short codes for vectors, exact to the last bit.

Vectors become whole numbers and are cut into parts; a part is stored as the
number of the nearest entry of its codebook.  Distances come from matrix
products of floating-point numbers, which are fast, on limbs so short that every
product and sum stays below 2**53 and is exact.  So codes and codebooks don't
depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from talentspark.llm.tables import corpus_table, keep

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components are smaller than this, so a squared distance over 512 components fits 64 bits.
COMPONENT_LIMIT = 2 ** 26
# Vectors compared with a codebook at once.
VECTORS_AT_ONCE = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split whole numbers into limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    limbs = []
    while len(values) and max(-int(values.min()), int(values.max())) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of 64-bit integers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, left in enumerate(_limbs(a, bits)):
        for j, limb in enumerate(right):
            total += (left @ limb.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for every vector, and its squared distance."""
    distances = (codebook * codebook).sum(1) - 2 * exact_products(vectors, codebook)
    entries = distances.argmin(1)
    return entries, distances[np.arange(len(vectors)), entries] + (vectors * vectors).sum(1)


def _assigned(batch: pa.RecordBatch, codebooks: list[np.ndarray]) -> Iterator[tuple[int, int, list]]:
    """Slices of a batch with each part's vectors, entries and distances."""
    cuts = np.cumsum([book.shape[1] for book in codebooks])[:-1]
    for i in range(0, batch.num_rows, VECTORS_AT_ONCE):
        part = batch.column("vector").slice(i, VECTORS_AT_ONCE)
        matrix = np.asarray(part.flatten()).astype(np.int64).reshape(len(part), -1)
        yield i, len(part), [(piece, *nearest(piece, book)) for piece, book in zip(np.split(matrix, cuts, 1), codebooks)]


def _sums(codebooks: list[np.ndarray]):
    """Per task and slot: sums of the components of every entry's parts, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            for _, _, found in _assigned(batch, codebooks):
                for total, (piece, entries, _) in zip(totals, found):
                    order = np.argsort(entries, kind="stable")
                    used, starts = np.unique(entries[order], return_index=True)
                    total[used, :-1] += np.add.reduceat(piece[order], starts, axis=0)
                    total[used, -1] += np.diff(np.append(starts, len(order)))
        flat = np.concatenate([total.ravel() for total in totals])
        slots = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(flat[slots], pa.int64())], ["slot", "total"])
    return run


def _codes(codebooks: list[np.ndarray], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size, found in _assigned(batch, codebooks):
                codes = np.stack([entries for _, entries, _ in found], 1).astype(np.uint8)
                errors = sum(distances for _, _, distances in found)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(i, size) for name in names), pa.array([row.tobytes() for row in codes], pa.binary()),
                     pa.array(errors, pa.int64())], [*names, "code", "error"])
    return run


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks for a stored table ``(id, vector)`` of whole numbers: one matrix of entries per part.

    They start as the parts of the vectors with the smallest ids.  Each round
    gives every part to its nearest entry and moves the entry to the floored
    mean of its parts.  Only sums per entry leave a task, so the driver gets
    ``entries * width`` numbers however many vectors there are.
    """
    first = [row[0] for row in vectors.orderBy("id", "vector").limit(entries).select("vector").collect()]
    codebooks = np.array_split(np.array(first, np.int64).reshape(len(first), -1), parts, axis=1) if first else []
    for _ in range(rounds if first else 0):
        sums = vectors.select("vector").mapInArrow(_sums(codebooks), "slot int, total long").groupBy("slot").agg(
            F.sum("total").alias("total")).toPandas()
        flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in codebooks), np.int64)
        flat[sums["slot"]] = sums["total"]
        moved = []
        for book in codebooks:
            total, flat = np.split(flat, [len(book) * (book.shape[1] + 1)])
            total = total.reshape(len(book), -1)
            used = total[:, -1:] > 0
            moved.append(np.where(used, total[:, :-1] // np.maximum(total[:, -1:], 1), book))
        codebooks = moved
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimals joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = SCALE, parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace a vector column by ``code``, one byte per part, and ``error``, the squared distance to what it stands for.

    Components become ``floor(scale * x)``.  Rows are left out if their id is
    null, or if their vector is null, empty, holds a null or non-finite
    component or one that is too large to be exact, or has another length than
    that of the smallest id.  A length that ``parts`` doesn't divide makes the
    first parts longer by one.  Rows of one id keep a code each.  Columns
    named ``code`` or ``error`` are replaced.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds one byte per part, so a codebook has 1 to 256 entries")
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    others = [name for name in rows.columns if name not in (vector_column, "code", "error")]
    kept = keep(rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & usable).select(
        F.struct(*others).alias("row"), F.col(id_column).alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")), "vector-codes/vectors")
    first = kept.orderBy("id", "vector").select(F.size("vector")).first()
    kept = kept.where(F.size("vector") == (first[0] if first else 0))
    codebooks = fit_codebooks(kept, parts, entries, rounds)
    named = kept.select("row", "vector")
    schema = named.select("row").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    return named.mapInArrow(_codes(codebooks, ["row"]), schema).select("row.*", "code", "error"), codebooks


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label and the digest of the codebooks."""
    codes, codebooks = compress_vectors(corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    codes = keep(codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes/codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
