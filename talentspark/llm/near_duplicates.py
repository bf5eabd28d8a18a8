"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the bag of its five-word shingles, repeats included.  Its
signature comes from Poisson processes: every unit of a shingle's count sends
points at random times to random signature places, and a place keeps its
earliest point.  Two bags then agree in a place with exactly the probability
of their weighted Jaccard similarity.  Counts are covered by intervals that
double in width, so a shingle costs time logarithmic in its count, and a text
stops drawing points once every place is filled.

Documents that agree in a whole band of places become candidates.  Those whose
whole signatures agree far too little are dropped, and a link counts only when
the shingle bags themselves overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import connected, corpus_table, keep
from talentspark.llm.words import mix, shingles, word_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 18 bands of 5 places find a pair of similarity 0.8 with probability 0.9992, and closer pairs more surely.
BANDS = 18
BAND_PLACES = 5
# Texts of a bucket that all its others are compared with first.
HUBS = 3
# Candidates are dropped when their signatures agree in so many standard deviations fewer places than
# those of texts just similar enough; such a pair is lost with a probability of about 0.00001.
SLACK = 4.5
# Text whose pairs are compared at once.
PAIR_BYTES = 2_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ELEMENT_BITS = 44


def shingle_bags(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, shingle and count."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((text << np.uint64(_ELEMENT_BITS)) | (hashes >> np.uint64(64 - _ELEMENT_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_ELEMENT_BITS)).astype(np.int64), keys & np.uint64((1 << _ELEMENT_BITS) - 1), counts


def bag_signatures(text: np.ndarray, element: np.ndarray, count: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``places`` per text; texts without shingles get zeros."""
    signatures = np.zeros((texts, places), np.uint32)
    weight = np.bincount(text, count, texts)
    horizon = places * (np.log(places) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        chosen = open_texts[text]
        cells, times, points = _arrivals(text[chosen], element[chosen], count[chosen], horizon, places)
        order = np.argsort(-times, kind="stable")
        found = np.zeros(texts * places, bool)
        found[cells] = True
        flat = signatures.reshape(-1)
        flat[cells[order]] = points[order]
        open_texts &= ~found.reshape(texts, places).all(1)
        horizon *= 2
    return signatures


def _arrivals(text, element, count, horizon, places):
    """All points that arrive before each text's horizon: place, time and identity."""
    cells, times, points = [], [], []
    low = 0
    while len(text):
        width = max(low, 1)
        who, limit = text, count
        seed = mix(element * _GOLDEN + np.uint64(low))
        now = np.zeros(len(who))
        draw = np.zeros(1, np.uint64)
        while len(who):
            random = mix(seed + draw * _GOLDEN)
            now = now - np.log1p((random >> np.uint64(11)) * -(2.0 ** -53)) / width
            live = now <= horizon[who]
            who, limit, seed, now, random = who[live], limit[live], seed[live], now[live], mix(~random[live])
            at = low + ((random >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            hit = at < limit
            place = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
            cells.append((who * places + place)[hit])
            times.append(now[hit])
            points.append((mix(random[hit]) >> np.uint64(32)).astype(np.uint32))
            draw = draw + np.uint64(1)
        low = width if low == 0 else low * 2
        more = count > low
        text, element, count = text[more], element[more], count[more]
    return np.concatenate(cells), np.concatenate(times), np.concatenate(points)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per text and band."""
    rows = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for place in range(rows.shape[2]):
        out = mix(out * _GOLDEN + rows[:, :, place])
    return out


def bag_similarities(texts: pa.Array, others: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of ``texts[i]`` and ``others[i]``; 0 if both are empty."""
    bags = []
    for column in (texts, others):
        keys, counts, size = [], [], np.zeros(len(texts))
        for i, j, words in word_slices(column):
            text, element, count = shingle_bags(*shingles(words, shingle_words))
            keys.append((text + i).astype(np.uint64) << np.uint64(_ELEMENT_BITS) | element)
            counts.append(count)
            size[i:j] = np.bincount(text, count, j - i)
        bags.append((np.concatenate(keys), np.concatenate(counts), size) if keys else (np.zeros(0, np.uint64), np.zeros(0, int), size))
    (a, n, a_size), (b, m, b_size) = bags
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount((both >> np.uint64(_ELEMENT_BITS)).astype(np.int64), np.minimum(n[i], m[j]), len(texts))
    return shared / np.maximum(a_size + b_size - shared, 1)


def _signed(shingle_words: int, bands: int, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in word_slices(batch.column(1)):
                hashes, offsets = shingles(words, shingle_words)
                signature = bag_signatures(*shingle_bags(hashes, offsets), j - i, bands * places)
                whole, _ = shingles(words, 1 << 40)
                other, _ = shingles(_remixed(words), 1 << 40)
                keys = np.zeros((j - i, 2), np.uint64)
                keys[words.counts() > 0] = np.stack([whole, other], 1)
                found = np.where((words.counts() > 0)[:, None], band_hashes(signature, bands), np.uint64(0))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, (j - i + 1) * bands, bands, dtype=np.int32),
                                             pa.array(found.reshape(-1).view(np.int64)))], ["id", "text_key", "marks", "bands"])
    return run


def _remixed(words):
    return type(words)(mix(words.hashes + _GOLDEN), words.starts, words.ends, words.first, words.sums)


def _likely(places: int, similarity: float):
    """Keep pairs ``(id, hub, marks, hub_marks)`` whose signatures, one byte per place, agree often enough."""
    least = places * similarity - SLACK * np.sqrt(places * similarity * (1 - similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, places) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(1) >= least))
    return run


def _pair_slices(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive pairs ``(id, hub, text, hub_text)`` with about ``PAIR_BYTES`` of text; a longer pair may be added."""
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(pairs.column(k)), 0)).astype(np.int64) for k in (2, 3))
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIR_BYTES)) + 1
    for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield pairs.slice(i, j - i)


def _verified(shingle_words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The shingles of a whole batch of pairs take many times the room of its texts.
            for pairs in _pair_slices(batch):
                good = bag_similarities(pairs.column(2), pairs.column(3), shingle_words) >= similarity
                yield pairs.select([0, 1]).filter(pa.array(good))
    return run


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                           bands: int = BANDS, band_places: int = BAND_PLACES) -> DataFrame:
    """Group documents that are near copies: one row ``(id, class_id, copies)`` per document.

    ``class_id`` is the smallest id of the group and ``copies`` its size.
    Linked documents share a group, also through others.  Documents with the
    same words in the same order are copies whatever their length; so are all
    null, empty and blank texts.  Rows without an id are left out, a repeated
    row repeats in the result, and other columns of ``docs`` are ignored.

    Equal texts are reduced to one before candidates are sought.  In every
    band bucket all texts are compared with the most connected ones, its hubs.
    Where that leaves several groups in a bucket, their texts are compared with
    each other if they share a shingle that is rare enough, which no pair that
    is similar enough can lack.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    signed = keep(rows.mapInArrow(_signed(shingle_words, bands, band_places),
                                  f"id {id_type}, text_key binary, marks binary, bands array<bigint>"), "near-duplicates/signatures")
    texts = signed.groupBy("text_key").agg(F.min(F.struct("id", "bands", "marks")).alias("least"))
    places = texts.where("least.bands[0] <> 0 or least.bands[1] <> 0").select(
        F.col("least.id").alias("id"), F.col("least.marks").alias("marks"), F.explode("least.bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keep(places.join(shared, "bucket"), "near-duplicates/buckets")
    # The hub of a bucket is the text that shares most buckets with most others.
    known = members.groupBy("id").agg(F.sum("size").alias("reach"))
    members = keep(members.drop("size").join(known, "id"), "near-duplicates/members")
    bodies = keep(rows.join(known.select("id"), "id").dropDuplicates(["id"]), "near-duplicates/texts")

    order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "id")
    hubs = keep(members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)
                .select("bucket", "id", "marks"), "near-duplicates/hubs")
    pairs = members.join(hubs.select("bucket", F.col("id").alias("hub"), F.col("marks").alias("hub_marks")), "bucket").where(
        "id <> hub").select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub"), "marks", "hub_marks")
    pairs = pairs.mapInArrow(_likely(bands * band_places, similarity), f"id {id_type}, hub {id_type}").distinct()
    links = _links(pairs, bodies, shingle_words, similarity)
    labels = connected(_ends(links), "near-duplicates/groups")

    # A bucket is settled once all its texts but the hubs, which were compared with all, are in one group.
    others = _labelled(members.join(hubs, ["bucket", "id"], "left_anti").select("bucket", "id"), labels)
    split = others.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = others.join(split, "bucket").select("id", "root").distinct()
    pairs = _sharing_rare_shingles(bodies.join(apart, "id").select("id", "root", "text"), shingle_words, similarity)
    links = _links(pairs, bodies, shingle_words, similarity)
    merged = _labelled(_labelled(links, labels).select(F.col("hub").alias("id"), F.col("root").alias("a")), labels)
    merged = connected(merged.select("a", F.col("root").alias("b")), "near-duplicates/merged")
    return _classes(signed, texts, labels, merged)


def _links(pairs: DataFrame, bodies: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs ``(id, hub)`` whose texts are similar enough."""
    sides = keep(pairs, "near-duplicates/pairs").join(bodies, "id").join(
        bodies.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub").select("id", "hub", "text", "hub_text")
    return keep(sides.mapInArrow(_verified(shingle_words, similarity), pairs.schema), "near-duplicates/links")


def _sharing_rare_shingles(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """All pairs of ``texts(id, root, text)`` with different roots that can be similar enough.

    Shingles are put in one order, rarest first.  Two bags that overlap enough
    must share one so early in both that enough shingles follow it.  Pairs of
    the root that holds most texts with a shingle are never formed.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    bags = keep(texts.mapInArrow(_numbered(shingle_words), f"id {id_type}, root {id_type}, shingles array<bigint>").select(
        "id", "root", F.size("shingles").alias("total"), F.explode("shingles").alias("shingle")), "near-duplicates/shingles")
    rarest = Window.partitionBy("id").orderBy("uses", "shingle")
    early = keep(bags.join(bags.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
                 .withColumn("left", F.col("total") - F.row_number().over(rarest) + 1)
                 .where((F.col("left") >= F.col("total") * similarity - 1e-6) & (F.col("uses") > 1)).drop("uses"),
                 "near-duplicates/rare")
    main = early.groupBy("shingle", "root").agg(F.count("*").alias("uses")).groupBy("shingle").agg(
        F.max(F.struct("uses", "root"))["root"].alias("main"), F.count("*").alias("roots")).where("roots > 1")
    outside = early.join(main, "shingle").where("root <> main")
    a, b = outside.alias("a"), early.alias("b")
    enough = (F.col("a.total") + F.col("b.total")) * (similarity / (1 + similarity)) - 1e-6
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root"))
                  & (F.least("a.left", "b.left") >= enough)).select(
        F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("hub")).distinct()


def _numbered(shingle_words: int):
    """Turn the shingle bag of every text into a set: the repeats of a shingle get numbers of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in word_slices(batch.column(2)):
                text, element, count = shingle_bags(*shingles(words, shingle_words))
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                values = mix(np.repeat(element, count) + nth.astype(np.uint64) * _GOLDEN)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, count, j - i))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i),
                    pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))], ["id", "root", "shingles"])
    return run


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _classes(signed: DataFrame, texts: DataFrame, labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Give every document the group of its text; ``merged`` relabels groups that turned out to be one."""
    owners = _labelled(texts.select("text_key", F.col("least.id").alias("id")), labels).select("text_key", F.col("root").alias("id"))
    owners = _labelled(owners, merged).select("text_key", F.col("root").alias("class_id"))
    classes = keep(signed.select("id", "text_key").join(owners, "text_key").select("id", "class_id"), "near-duplicates/classes")
    return classes.join(classes.groupBy("class_id").agg(F.count("*").alias("copies")), "class_id").select("id", "class_id", "copies")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Documents without their near copies: of every group the one with the smallest id stays, all columns kept.

    Rows that repeat an id count as copies of each other; rows without an id go.
    """
    classes = near_duplicate_classes(docs, id_column, **options)
    kept = classes.where("id = class_id").select(F.col("id").alias(id_column)).distinct()
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_duplicate_classes(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
