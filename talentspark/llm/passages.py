"""Remove passages that an earlier document already has.

A passage is a run of at least ``WINDOW_WORDS`` words.  Every window of that
many words gets two hashes: one chooses its bucket, the other one is compared
there.  Tasks read documents in slices.  They first settle the windows that
repeat within a slice, and send the others to their buckets.  A bucket finds the
windows that an earlier document has too and answers every slice.  So a window
shared by very many documents reaches a bucket once per slice, not once per
document, and buckets and slices have a fixed size.

The more buckets there are, the fewer windows of a document share one.  So what
goes with a window's hash, its document and place, is sent as differences in as
few bytes as they need, and takes no more room when the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from talentspark.llm.tables import corpus_table, keep
from talentspark.llm.words import Words, mix, shingles, word_slices

WINDOW_WORDS = 20
# Text whose windows share a bucket.
BUCKET_BYTES = 6_000_000

_SENT = "bucket int, slice long, ids binary, places binary, hashes array<long>"
_FOUND = "slice long, ids array<long>, places array<int>"


def window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every window, and the offsets between the texts' windows."""
    hashes, offsets = shingles(words, window, short=False)
    return hashes, mix(hashes ^ shingles(Words(mix(words.hashes + np.uint64(1)), words.starts, words.ends, words.first, words.sums),
                                         window, short=False)[0]), offsets


def repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Marks every hash that occurs earlier: with a smaller owner, or before it in the array."""
    order = np.lexsort((owners, hashes)) if len(owners) and (np.diff(owners) < 0).any() else np.argsort(hashes, kind="stable")
    marks = np.zeros(len(hashes), bool)
    marks[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return marks


def _lists(groups: np.ndarray, count: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Lists of the values of groups 0 to ``count - 1``; ``groups`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(groups, np.arange(count + 1)), pa.int32()), pa.array(values, kind))


def pack(groups: np.ndarray, count: int, values: np.ndarray) -> pa.LargeBinaryArray:
    """The values of groups 0 to ``count - 1`` as differences of 7 bits a byte, the last byte below 128; ``groups`` ascends."""
    bounds = np.searchsorted(groups, np.arange(count + 1))
    steps = np.diff(values.astype(np.int64), prepend=0)
    first = bounds[:-1][np.diff(bounds) > 0]
    steps[first] = values[first]
    # Small steps down become small numbers too.
    steps = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    sizes = np.ones(len(steps), np.int64)
    for bits in range(7, 64, 7):
        sizes += steps >> np.uint64(bits) > 0
    ends = np.append(0, np.cumsum(sizes))
    data = np.zeros(ends[-1], np.uint8)
    for i in range(sizes.max(initial=0)):
        reach = np.flatnonzero(sizes > i)
        data[ends[reach] + i] = (steps[reach] >> np.uint64(7 * i) & np.uint64(127)) + np.where(sizes[reach] > i + 1, 128, 0).astype(np.uint64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(ends[bounds].astype(np.int64)), pa.py_buffer(data)])


def unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column made by :func:`pack`, and the number of each row's values."""
    packed = pa.concat_arrays(column.cast(pa.large_binary()).chunks)
    bounds = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1, packed.offset * 8)
    data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    ends = np.flatnonzero(data < 128) + 1
    starts = np.append(0, ends)[:-1]
    steps = np.zeros(len(ends), np.uint64)
    for i in range((ends - starts).max(initial=0)):
        reach = np.flatnonzero(ends - starts > i)
        steps[reach] |= (data[starts[reach] + i] & np.uint8(127)).astype(np.uint64) << np.uint64(7 * i)
    sums = np.append(0, np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64)))
    rows = np.searchsorted(ends, bounds - bounds[0], "right")
    return sums[1:] - np.repeat(sums[rows[:-1]], np.diff(rows)), np.diff(rows)


def _send_windows(window: int, buckets: int):
    """Per slice, the windows of every bucket, and those already settled (without hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.sort_by("id") if batch.num_rows else batch
            for i, j, words in word_slices(batch.column("text")):
                hashes, others, offsets = window_hashes(words, window)
                ids = np.asarray(batch.column("id").slice(i, j - i).cast(pa.int64()))
                owners = np.repeat(ids, np.diff(offsets))
                places = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
                settled = repeated(hashes, np.zeros(0))
                # Bucket numbers; what is settled passes through any bucket, in a list of its own.
                bucket = ((others >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                bucket[settled] = buckets
                order = np.argsort(bucket, kind="stable")
                bucket, owners, places, hashes = bucket[order], owners[order], places[order], hashes[order]
                used, group = np.unique(bucket, return_inverse=True)
                data = int(np.searchsorted(bucket, buckets))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(used == buckets, number % buckets, used), pa.int32()),
                    pa.array(np.full(len(used), number), pa.int64()),
                    pack(group, len(used), owners).cast(pa.binary()),
                    pack(group, len(used), places).cast(pa.binary()),
                    _lists(group[:data], len(used), hashes[:data].view(np.int64), pa.int64())],
                    ["bucket", "slice", "ids", "places", "hashes"])
                number += 1
    return run


def _flat(group: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the number of each row's values."""
    column = group.column(name).combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    return np.asarray(column.flatten()), np.asarray(column.value_lengths())


def _settle_bucket(group: pa.Table) -> pa.Table:
    """The windows of every slice that an earlier document has too; what is settled passes through."""
    owners, sizes = unpack(group.column("ids"))
    places, _ = unpack(group.column("places"))
    hashes, compared = _flat(group, "hashes")
    rows = np.repeat(np.arange(len(sizes)), sizes)
    marks = np.ones(len(owners), bool)
    open_windows = np.repeat(compared > 0, sizes)
    marks[open_windows] = repeated(hashes, owners[open_windows])
    used, found = np.unique(rows[marks], return_inverse=True)
    return pa.table({"slice": group.column("slice").take(pa.array(used)), "ids": _lists(found, len(used), owners[marks], pa.int64()),
                     "places": _lists(found, len(used), places[marks], pa.int32())})


def _by_document(window: int):
    """From all found windows of a slice to the stretches of words that they cover in each document."""
    def run(group: pa.Table) -> pa.Table:
        ids, places = _flat(group, "ids")[0], _flat(group, "places")[0]
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        starts = np.append(True, (np.diff(ids) != 0) | (np.diff(places) > window))[:len(ids)]
        ends = np.append(starts[1:], True)[:len(ids)]
        found, document = np.unique(ids[starts], return_inverse=True)
        return pa.table({"id": pa.array(found, pa.int64()), "begins": _lists(document, len(found), places[starts], pa.int32()),
                         "ends": _lists(document, len(found), places[ends] + window, pa.int32())})
    return run


def _cut(names: list[str], text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("row").flatten()
            kept, total, removed = [], [], []
            for text, begins, ends in zip(columns[names.index(text_column)], batch.column("begins").to_pylist(),
                                          batch.column("ends").to_pylist()):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if begins:
                    stay = np.ones(len(words), bool)
                    for some in zip(begins, ends):
                        for a, b in zip(*some):
                            stay[a:b] = False
                    words = list(compress(words, stay))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [*names, "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every document with an id.

    A word goes if it lies in a run of ``window`` words that also starts earlier:
    in a document with a smaller id, or earlier in the same document.  The kept
    words are joined by single spaces.  Null and empty texts have no words, ids
    are whole numbers and unique, and existing columns of the added names are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text").where(F.col(id_column).isNotNull())
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = rows.mapInArrow(_send_windows(window, size // BUCKET_BYTES + 1), _SENT).groupBy("bucket").applyInArrow(
        _settle_bucket, _FOUND)
    stretches = found.groupBy("slice").applyInArrow(_by_document(window), "id long, begins array<int>, ends array<int>")
    stretches = keep(stretches.groupBy("id").agg(F.collect_list("begins").alias("begins"), F.collect_list("ends").alias("ends")),
                     "passages/stretches")
    # The documents' own columns stay inside one, so they can have any name.  The stretches grow with the corpus, so they
    # are merged and never broadcast.
    joined = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).cast("long").alias("id")).join(
        stretches.hint("merge"), "id", "left")
    added = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("")}
    return joined.mapInArrow(_cut(docs.columns, text_column), docs.withColumns(added).schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the checksum of what every document keeps."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
