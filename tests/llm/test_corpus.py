"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentspark.llm import (fingerprints, language, mixing, near_duplicates, passages, sentencepieces, sharding, tables,
                             toxicity, transcripts, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, tokens string"


def sentence(seed: int, words: int, vocabulary: int = 5000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with null, empty, blank, short, repeated and long texts; two columns clash with added names."""
    base = sentence(1, 300)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t", "one two", sentence(2, 60), sentence(3, 40) + "\n" + base[:400],
             sentence(2, 60) + " tail", sentence(4, 30) + " " + sentence(4, 30), sentence(5, 20_000), sentence(6, 19), None]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 4}", None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_pairs_are_compared_in_slices_of_bounded_size(monkeypatch):
    texts = pa.array([None, sentence(7, 3000)] + [sentence(i, 60) for i in range(200)])
    ids = pa.array(range(len(texts)))
    pairs = pa.RecordBatch.from_arrays([ids, ids, texts, texts], ["id", "hub", "text", "hub_text"])
    compare, sizes = near_duplicates.bag_similarities, []

    def measured(a, b, shingle_words):
        sizes.append(a.nbytes + b.nbytes)
        return compare(a, b, shingle_words)

    monkeypatch.setattr(near_duplicates, "bag_similarities", measured)
    monkeypatch.setattr(near_duplicates, "PAIR_BYTES", 10_000)
    found = [i for batch in near_duplicates._verified(5, 0.8)(iter([pairs, pairs[:0]])) for i in batch.column(0).to_pylist()]
    assert found == list(range(1, len(texts)))
    assert len(sizes) > 10 and sorted(sizes)[-2] < 15_000


def test_connected_groups_equal_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for pair in links for n in pair}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = tables.connected(spark.createDataFrame(links, "a int, b int"), "test/groups")
    expected = {n: r for n, r in root.items() if any(n in pair and pair[0] != pair[1] for pair in links)}
    assert {r["node"]: r["root"] for r in found.collect()} == expected


def test_shards_are_even_gapless_and_repeatable(docs, spark):
    many = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    found = sharding.assign_shards(many, "doc_id", 8).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(found) == sorted(sharding.assign_shards(many.repartition(5), "doc_id", 8).collect())
    loose = {k: {r["doc_id"]: r["shard"] for r in sharding.assign_shards(many, "doc_id", k, headroom=0.25).collect()} for k in (8, 9)}
    assert sum(loose[8][d] != loose[9][d] for d in loose[8]) < 1003 * 0.4
    assert sharding.assign_shards(docs.limit(0), "doc_id", 8).count() == 0


def test_mix_reaches_targets_and_reshares_what_capped_sources_leave(spark, docs):
    rows = [(i, f"s{i % 3}" if i % 7 else None, " ".join(["w"] * (1 + i % 9))) for i in range(3000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    goal, open_sources = {}, dict(zip(["s0", "s1", "s2", None], [3, 1, 2, 3]))
    left = 1.5 * sum(sizes.values())
    while capped := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * sizes[s]]:
        for s in capped:
            goal[s] = 2 * sizes[s]
            del open_sources[s]
        left = 1.5 * sum(sizes.values()) - sum(goal.values())
    goal |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    assert target == pytest.approx(goal)
    assert all(abs(taken[s] - goal[s]) <= 10 for s in goal)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_windows_stay_small_when_many_buckets_part_them(spark):
    docs = spark.createDataFrame([(i * 7, sentence(i, 300)) for i in range(1000)], "id long, text string").coalesce(1)
    sent = docs.mapInArrow(passages._send_windows(20, 5000), passages._SENT).toArrow()
    windows = sum(len(hashes) for hashes in sent.column("hashes"))
    assert windows == 1000 * 281
    assert sent.nbytes < 14 * windows


def test_packed_values_come_back():
    groups = np.array([1, 1, 1, 3, 3, 4])
    values = np.array([5, 5, 2**63 - 1, -2**63, 0, -1])
    packed = passages.pack(groups, 6, values)
    found, sizes = passages.unpack(pa.chunked_array([packed.slice(0, 2), packed.slice(2)]))
    assert found.tolist() == values.tolist() and sizes.tolist() == [0, 3, 0, 2, 1, 0]


def test_passage_removal_equals_brute_force(docs):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts_of(docs).items()):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = passages.remove_repeated_passages(docs)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()} == expected
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity_without_bias():
    draw = np.random.default_rng(5)
    shared = draw.integers(0, 2 ** 63, 300, dtype=np.uint64)
    bags = [np.concatenate([shared, shared[:80], shared[:80]]), np.concatenate([shared, draw.integers(0, 2 ** 63, 60, dtype=np.uint64)])]
    bag = near_duplicates.shingle_bags(np.concatenate(bags), np.cumsum([0, *map(len, bags)]))
    a, b = near_duplicates.bag_signatures(*bag, 2, 4000)
    assert (a == b).mean() == pytest.approx(300 / (460 + 360 - 300), abs=0.03)


def bag_similarity(text, other, size=5):
    a, b = (Counter(tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))) for w in (text.split(), other.split()))
    return (a & b).total() / max((a | b).total(), 1)


def test_every_link_between_half_similar_texts_is_found(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = sentence(1, 120).split()
        for at in draw.sample(range(120), draw.choice([1, 4, 4, 5])):
            words[at] = f"edit{draw.random()}"
        texts.append(" ".join(words))
    texts += ["", "one", "one two", "one one one one one one one"]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    similar = near_duplicates.bag_similarities(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs]))
    assert similar.tolist() == pytest.approx([bag_similarity(texts[i], texts[j]) for i, j in pairs])
    root = list(range(len(texts)))
    for (i, j), value in zip(pairs, similar):
        if value >= near_duplicates.SIMILARITY:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert 5 < len(set(root)) < 60
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["id"]: r["class_id"] for r in found.collect()} == dict(enumerate(root))


def test_near_copies_share_a_class_and_others_do_not(docs):
    found = {r["id"]: (r["class_id"], r["copies"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in (0, 1, 2)] == [(0, 3)] * 3
    assert {found[i] for i in (3, 4, 5, 13)} == {(3, 4)}
    assert found[7] == found[9] == (7, 2)
    assert all(found[i] == (i, 1) for i in (6, 8, 10, 11, 12))
    assert {r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()} == {0, 3, 6, 7, 8, 10, 11, 12}


def test_fingerprints_merge_and_estimate(spark, docs):
    a, b = (pa.array([sentence(i, 900), sentence(i, 900) + " " + sentence(i + 50, 900)]) for i in (7, 8))
    one, both = map(fingerprints.decode, fingerprints.sketches(a))
    assert fingerprints.resemblance(one, both) == pytest.approx(0.5, abs=0.15)
    assert fingerprints.containment(one, both) == pytest.approx(1.0, abs=0.2)
    assert fingerprints.distinct_shingles(both) == pytest.approx(1796, rel=0.3)
    assert fingerprints.resemblance(one, fingerprints.decode(fingerprints.sketches(b)[0])) < 0.05
    made = fingerprints.add_fingerprints(docs.select("doc_id", "source", "text"), {"text": "fingerprint"})
    rows = {r["doc_id"]: r for r in made.collect()}
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[3]["fingerprint"] == ""
    expected = defaultdict(lambda: np.zeros(0, np.uint64))
    for r in rows.values():
        expected[r["source"]] = fingerprints.merge(expected[r["source"]], fingerprints.decode(r["fingerprint"]))
    merged = fingerprints.merge_fingerprints(made, "source").collect()
    assert {r["source"]: r["fingerprint"] for r in merged} == {s: fingerprints.encode(v) for s, v in expected.items()}


def test_fingerprints_and_their_likeness_take_one_python_step(spark, docs, capsys):
    pairs = docs.select("doc_id", "text", F.lit(sentence(1, 300)).alias("other"))
    made = fingerprints.add_fingerprints(pairs, {"text": "one", "other": "two"}, {"alike": ("one", "two")})
    capsys.readouterr()
    made.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    rows = {r["doc_id"]: r for r in made.collect()}
    assert rows[0]["alike"] == 1.0 and rows[3]["alike"] == 0.0 and 0.9 < rows[2]["alike"] < 1.0


def test_automaton_cuts_text_into_longest_matches():
    automaton = language.SuffixAutomaton("abcabxabcd")
    def greedy(text, reference="abcabxabcd"):
        count = at = 0
        while at < len(text):
            size = max([n for n in range(1, len(text) - at + 1) if text[at:at + n] in reference], default=1)
            at, count = at + size, count + 1
        return count
    draw = random.Random(9)
    for _ in range(200):
        text = "".join(draw.choice("abcdxz") for _ in range(draw.randrange(12)))
        assert automaton.phrases(text) == greedy(text)


def test_languages_of_held_out_documents(spark, sf0001, docs):
    rows = tables.corpus_table(spark, sf0001, "documents")
    references = language.sample_references(rows, ~language.held_out(4, 2))
    found = language.identify(rows.where(language.held_out(4, 2)), references).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, references).collect()}
    assert odd[3] == odd[4] == odd[5] == "und"


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up languages; every text opens with the same long boilerplate.
    opening = " ".join(["terms of use"] * 500)
    own = {"aa": "bim bam bom", "bb": "zuk zek zik"}
    rows = spark.createDataFrame([(i, f"{opening} {own[lang]}", lang) for i, lang in enumerate(["aa", "bb"] * 5)],
                                 "doc_id long, text string, lang string")
    identifier = language.Identifier(language.sample_references(rows, F.lit(True)))
    assert {lang: identifier.predict(text)[0] for lang, text in own.items()} == {"aa": "aa", "bb": "bb"}


def test_pipeline_keeps_documents_when_no_language_is_known(spark):
    rows = spark.createDataFrame([(1, "één", None), (2, "12 _ 3", None), (3, "", None), (4, None, None), (5, "7 日本", None)],
                                 "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, rows, "")
    assert sorted(map(tuple, found.collect())) == [(1, "één", None), (5, "7 日本", None)]


def test_toxicity_of_held_out_documents(spark):
    # Made-up texts: toxic ones hold an invented insult.
    texts = [sentence(i, 60) + (" blorgface" if i % 3 == 0 else "") for i in range(400)]
    labels = np.arange(400) % 3 == 0
    model = toxicity.train(pa.array(texts[:300]), labels[:300])
    assert ((model.scores(pa.array(texts[300:])) >= 0.5) == labels[300:]).mean() > 0.97
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x blorgface")], "doc_id int, text string")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert scores[1] == scores[2] < 0.5 <= scores[3]


def test_toxicity_keeps_the_share_of_toxic_labels_beyond_the_sample(spark):
    # Made-up texts: of those with the invented word grumbly fewer than half are toxic.
    rows = [(i, sentence(i, 60) + (" blorgface" if i % 30 == 0 else " grumbly" if i % 30 in (15, 7) else ""), int(i % 15 == 0))
            for i in range(1500)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_sample(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), F.lit(True), texts=100)
    plain, weak, strong = model.scores(pa.array(["x", "x grumbly", "x blorgface"]))
    assert plain < weak < 0.5 < strong


def test_token_ids_equal_the_models_own_library(spark, docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL_FILE)
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  a  b ", "a\n\n b\t", "héé <s> 日本語 😀́", "aaaaaaaaa bbbb", "▁x ▁", " x", sentence(1, 300)]
    assert sentencepieces.load_codec(path).encode(texts).to_pylist() == own.encode(texts)
    found = sentencepieces.encode_texts(docs, sentencepieces.load_codec(path))
    back = sentencepieces.decode_tokens(found, sentencepieces.load_codec(path)).collect()
    assert all(r["restored"] and r["decoded"] == (r["text"] or "") for r in back)


def test_transcripts_recover_turns_with_and_without_markers(spark):
    # Made-up chats.
    chats = [[("user", f"User: question {i}?"), ("assistant", f"Assistant: {sentence(i, 30)}."), ("assistant", sentence(i + 99, 40) + ".")]
             for i in range(50)]
    model = transcripts.fit_role_model(chats)
    text = "User: why?\nAssistant: " + sentence(200, 35) + ".\n" + sentence(201, 35) + ".\nUser: thanks?"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "\n \n")], "conv_id int, transcript string")
    found = {r["conv_id"]: r for r in transcripts.format_transcripts(rows, model).collect()}
    assert [t["role"] for t in found[1]["turns"]] == ["user", "assistant", "user"]
    assert found[1]["turns"][0]["text"] == "why?" and found[1]["chat"].startswith("<|user|>\nwhy?\n<|end|>")
    assert found[2]["turns"] == found[3]["turns"] == [] and found[2]["chat"] == ""


def test_words_before_a_colon_stay_unless_they_name_a_speaker():
    # Made-up chats.
    chats = [[("user", f"User: question {i}?"), ("assistant", f"Assistant: {sentence(i, 30)}."), ("assistant", f"Note: {sentence(i, 9)}.")]
             for i in range(50)]
    model = transcripts.fit_role_model(chats)
    text = "User: why?\nAssistant: " + sentence(200, 30) + ".\nNote: take care."
    assert transcripts.read_turns(text, model) == [("user", "why?"), ("assistant", sentence(200, 30) + ".\nNote: take care.")]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.1, (700, 16)).astype(float)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 16), (902, [float("nan")] * 16)]
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    ready = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", 256)
    found = vector_search.top_matches(ready, F.col("id") % 50 == 0, 5, block_vectors=200, query_block=5)
    assert {tuple(r) for r in found.collect()} == expected
