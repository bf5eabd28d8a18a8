"""Score texts for toxicity with weak supervision.

Labelled texts only serve to find vocabulary: words and word beginnings that
toxic texts use far more often.  These form lexicon voters, next to pattern
voters such as shouting.  A generative model estimates how accurate each voter
is, and counts voters that err together as fewer.  Its posterior labels train a
linear classifier that scores any text by the whole of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import corpus_table
from talentspark.llm.words import Words, mix, word_slices

# The training sample: at most so many texts per label.
SAMPLE_TEXTS = 3000
VOCABULARY = 512
PREFIX_BYTES = (4, 5, 6, 7, 8, 9)
# A term must be this many times as common in toxic texts, and occur in so many of them.
LEAST_LIFT = 4.0
LEAST_TEXTS = 5
LEXICONS = 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case with punctuation as spaces, byte by byte."""
    texts = texts.cast(pa.large_string())
    data = texts.buffers()[2]
    if not data:
        return texts
    data = _LOWER[np.frombuffer(data, np.uint8)]
    data[_NOT_WORD[data]] = 32
    return pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(data), texts.buffers()[0],
                                            texts.null_count, texts.offset)


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words and word beginnings, with the text each belongs to."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    yield words.hashes, text
    for length in PREFIX_BYTES:
        hashes, which = words.prefixes(length)
        yield mix(hashes ^ np.uint64(length)), text[which]


def _patterns(texts: list[str | None]) -> np.ndarray:
    """Votes of the pattern voters: mostly capitals, repeated exclamation marks."""
    return np.array([[sum(map(str.isupper, t)) > 0.5 * max(len(t), 1), "!!" in t] for t in (x or "" for x in texts)], float).reshape(-1, 2)


def _present(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Which terms of the sorted vocabulary each text has."""
    found = np.zeros((len(texts), len(vocabulary)), bool)
    if len(vocabulary):
        for i, _, words in word_slices(_plain(texts)):
            for hashes, text in _terms(words):
                place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                found[i + text[hit], place[hit]] = True
    return found


def mine_vocabulary(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the terms most typical of toxic texts."""
    seen = []
    for i, _, words in word_slices(_plain(texts)):
        for hashes, text in _terms(words):
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
            seen.append(np.stack([hashes[new], toxic[i + text[new]].astype(np.uint64)]))
    if not seen:
        return np.zeros(0, np.uint64)
    hashes, label = np.concatenate(seen, 1)
    terms, at = np.unique(hashes, return_inverse=True)
    bad = np.bincount(at, label, len(terms))
    good = np.bincount(at, 1 - label.astype(float), len(terms))
    lift = (bad / max(toxic.sum(), 1)) / ((good + 0.5) / max((~toxic).sum(), 1))
    chosen = np.flatnonzero((bad >= LEAST_TEXTS) & (lift >= LEAST_LIFT))
    best = chosen[np.argsort(-(bad * np.log(lift.clip(1)))[chosen], kind="stable")[:VOCABULARY]]
    return np.sort(terms[best])


def posterior_labels(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: float, steps: int = 25) -> np.ndarray:
    """Probability of toxicity from voters of unknown accuracy.

    ``labels`` start the estimation and vote themselves from then on; every
    text counts ``counts`` times.  Each voter's weight is one over the sum of
    its correlations with all voters, given the true label, so copies of a
    voter count once together.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    belief, weight = labels.astype(float), np.ones(votes.shape[1])
    for _ in range(steps):
        bad, good = counts * belief, counts * (1 - belief)
        on = (votes.T @ bad + 0.5) / (bad.sum() + 1)
        off = (votes.T @ good + 0.5) / (good.sum() + 1)
        rest = votes - belief[:, None] * on - (1 - belief)[:, None] * off
        spread = np.sqrt(counts @ rest ** 2 / counts.sum()) + 1e-6
        shared = np.abs((rest * counts[:, None]).T @ rest / counts.sum()) / spread / spread[:, None]
        np.fill_diagonal(shared, 1.0)
        weight = 1 / shared.sum(0)
        odds = np.log(prior / (1 - prior)) + (votes * np.log(on / off) + (1 - votes) * np.log((1 - on) / (1 - off))) @ weight
        belief = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last; every text counts ``counts`` times."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (counts * (target - p)) - penalty * w
        change = np.linalg.solve((x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(penalty), slope)
        w = w + change
        if np.abs(change).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = np.column_stack([_present(texts, self.vocabulary), _patterns(texts.to_pylist())])
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1]).clip(-30, 30)))


def train(texts: pa.Array, labels: np.ndarray, counts: np.ndarray | None = None) -> ToxicityModel:
    """Fit all parts on labelled texts; without texts of both labels every text scores the share of toxic ones.

    Every text counts ``counts`` times, once by default.
    """
    toxic = np.asarray(labels, bool)
    counts = np.ones(len(toxic)) if counts is None else np.asarray(counts, float)
    share = float(np.clip(np.average(toxic, weights=counts) if len(toxic) else 0.0, 0.01, 0.99))
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.array([0.0, 0.0, np.log(share / (1 - share))]))
    vocabulary = mine_vocabulary(texts, toxic)
    present, patterns = _present(texts, vocabulary), _patterns(texts.to_pylist())
    lexicons = [present[:, k::LEXICONS].any(1) for k in range(LEXICONS)]
    belief = posterior_labels(np.column_stack([*lexicons, patterns]), toxic, counts, share)
    return ToxicityModel(vocabulary, fit_linear(np.column_stack([present, patterns]), belief, counts))


def train_on_sample(docs: DataFrame, labels: DataFrame, usable: Column, texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Train on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)`` where ``usable``.

    The sample may hold too few texts of the commoner label.  They count more
    often, so that toxic texts have the same share as among all usable labels.
    Only the ratio matters: were all texts counted at full size, the ridge
    would no longer hold back a model of so few texts.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").toArrow()
    toxic = np.asarray(sample.column("toxic").to_pylist(), bool)
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    counts = np.where(toxic, totals.get(True, 0) / max(toxic.sum(), 1), totals.get(False, 0) / max((~toxic).sum(), 1))
    return train(sample.column("text").combine_chunks(), toxic, counts / min(counts, default=1.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; null and empty texts score as texts without any known term."""
    docs = docs.drop("toxicity")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(names.index(text_column))))],
                                             [*names, "toxicity"])
    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_on_sample(docs, corpus_table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
