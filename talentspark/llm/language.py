"""Language identification by cross-parsing.

Each language has a reference of its commonest words.  A text is cut into the
longest pieces that occur in the reference; the fewer pieces it needs, the
closer it is to the language.  A suffix automaton of the reference finds the
pieces in one pass.  Pieces end at word boundaries, so a word's count is
looked up again wherever the word returns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import corpus_table

UNDETERMINED = "und"
# The training sample: so many documents per language.
SAMPLE_DOCUMENTS = 300
REFERENCE_CHARS = 40_000
# Words whose counts a task remembers at a time.
REMEMBERED_WORDS = 1_000_000
# Room for the number of pieces of a whole text.
COUNT_BITS = 40

_WORD = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """All substrings of a text, one state per group of substrings that end in the same places."""

    def __init__(self, text: str = ""):
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0
        for symbol in text:
            self.extend(symbol)

    def extend(self, symbol) -> None:
        state = self._add({}, self.length[self.last] + 1)
        at = self.last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            target = self.next[at][symbol]
            if self.length[target] != self.length[at] + 1:
                # Only the shorter substrings of the target also end here: they get a state of their own.
                copy = self._add(dict(self.next[target]), self.length[at] + 1)
                self.link[copy], self.link[target] = self.link[target], copy
                while at >= 0 and self.next[at].get(symbol) == target:
                    self.next[at][symbol] = copy
                    at = self.link[at]
                target = copy
            self.link[state] = target
        self.last = state

    def _add(self, following: dict, length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def phrases(self, text: str) -> int:
        """Number of longest matches the text is cut into; an unknown symbol is a piece by itself."""
        count = state = 0
        for symbol in text:
            following = self.next[state].get(symbol)
            if following is None:
                count += state > 0
                following = self.next[0].get(symbol)
                if following is None:
                    count += 1
                    following = 0
            state = following
        return count + (state > 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By language, the number of texts of a batch that have each word."""
    for batch in batches:
        counts = Counter((language, word) for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist())
                         for word in set(_WORD.findall(text.lower())))
        yield pa.RecordBatch.from_arrays([pa.array([language for language, _ in counts], pa.string()),
                                          pa.array([word for _, word in counts], pa.string()),
                                          pa.array(counts.values(), pa.int64())], ["lang", "word", "texts"])


def sample_references(docs: DataFrame, usable: Column, documents: int = SAMPLE_DOCUMENTS,
                      chars: int = REFERENCE_CHARS) -> dict[str, str]:
    """Learn references from ``docs(doc_id, text, lang)`` where ``usable``.

    The reference of a language holds its words by the number of texts they
    occur in, counted over the whole texts of a bounded number of documents.
    """
    known = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("place", F.row_number().over(draw)).where(F.col("place") <= documents)
    words = known.join(F.broadcast(picked), ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(
        _count_words, "lang string, word string, texts long").groupBy("lang", "word").agg(F.sum("texts").alias("texts"))
    size = F.length("word") + 1
    before = F.sum(size).over(Window.partitionBy("lang").orderBy(F.desc("texts"), "word").rowsBetween(Window.unboundedPreceding, 0)) - size
    ranked: dict[str, list[str]] = {}
    for row in words.withColumn("before", before).where(F.col("before") < chars).orderBy("lang", "before").collect():
        ranked.setdefault(row["lang"], []).append(row["word"])
    return {language: f" {' '.join(found)} "[:chars] for language, found in ranked.items()}


class Identifier:
    """Predicts languages from references; builds the automata when first used in a process."""

    def __init__(self, references: Mapping[str, str]):
        self.references = dict(references)
        self.automata, self.known = None, {}

    def __getstate__(self):
        return {"references": self.references, "automata": None, "known": {}}

    def _learn(self, words: set[str]) -> None:
        """Remember the number of pieces per language of new words, side by side in one whole number."""
        if self.automata is None:
            self.automata = [SuffixAutomaton(text) for text in self.references.values()]
        for word in words:
            pieces = 0
            if any(map(str.isalpha, word)):
                for automaton in self.automata:
                    pieces = pieces << COUNT_BITS | automaton.phrases(f" {word} ")
            self.known[word] = pieces

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how clearly it wins: 0.5 for a tie, near 1 if the runner-up needs far more pieces."""
        words = _WORD.findall((text or "").lower())
        try:
            pieces = sum(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self._learn(set(words).difference(self.known))
            pieces = sum(map(self.known.__getitem__, words))
        if not pieces:
            return UNDETERMINED, 0.0
        shifts = range(COUNT_BITS * (len(self.references) - 1), -1, -COUNT_BITS)
        # A piece of a larger reference takes more bits to name.
        total = [(pieces >> shift & (1 << COUNT_BITS) - 1) * np.log2(len(reference) + 1)
                 for shift, reference in zip(shifts, self.references.values())]
        best = int(np.argmin(total))
        others = total[:best] + total[best + 1:]
        return list(self.references)[best], float(min(others) / (min(others) + total[best])) if others else 1.0


def identify(docs: DataFrame, references: Mapping[str, str], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` from the whole text of every row.

    Texts that are null or have no letter get ``und`` with score 0; on a tie the
    language that sorts first wins.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names, identifier = docs.columns, Identifier(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identifier.predict(text.as_py()) for text in batch.column(names.index(text_column))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*names, "lang_pred", "lang_score"])
    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)


def held_out(parts: int, part: int) -> Column:
    """Documents kept from training: a fixed share by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, data_dir, "documents")
    references = sample_references(docs, ~held_out(4, 2))
    found = identify(docs.select("doc_id", held_out(4, 2).alias("held_out"), "text"), references)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
