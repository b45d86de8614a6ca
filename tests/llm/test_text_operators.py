"""Near duplicates, leaks, languages, licences and sampled pieces on small made-up tables."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import piece_sampling
from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.licenses import license_labels
from tidemark.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, key string, hashes string, node string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", None, "y") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {100: None, 101: "", 102: " \t ", 103: "one", 104: "ONE", 105: "one two three"}
    for base in range(6):
        source = words(rng, 60)
        for copy in range(9):
            edited = list(source)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(60)] = "".join(rng.choices("xyz", k=6))
            texts[base * 10 + copy] = " ".join(edited)

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, component = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    # A block of 4 splits the groups over several units of work.
    for block in (4, 512):
        got = near_duplicates(docs(spark, texts), shingle_words=4, block=block).collect()
        assert {r.doc_id: r.component_id for r in got} == component
        assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_of_repeated_ids_and_no_rows(spark):
    got = near_duplicates(docs(spark, [(1, "a b c"), (1, "d e f"), (2, "a b c"), (None, "d e f")]))
    assert sorted((str(r.doc_id), r.component_id) for r in got.collect()) == [
        ("1", 1), ("1", 1), ("2", 1), ("None", 1)]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(2)
    passage = " ".join(words(rng, 30))
    near = passage.replace("a", "A").replace(" ", ",  ", 3)
    edited = near[:50] + "##x" + near[52:]
    broken = " ".join("zz" if i % 4 == 0 else w for i, w in enumerate(passage.split()))
    around = " ".join(words(rng, 40))
    got = benchmark_leaks(
        docs(spark, {1: f"{around} {near} {around}", 2: f"{around}. {edited}", 3: broken, 4: around,
                     5: None, 6: "", 7: passage[:60]}),
        spark.createDataFrame([(9, passage), (8, None), (7, ""), (6, "short")], "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.edits for r in got.collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert found[1, 9] == 0 < found[2, 9] <= 9


def test_excerpts_and_short_items_are_leaks(spark):
    rng = random.Random(6)
    item, long = " ".join(words(rng, 66))[:394], " ".join(words(rng, 400))
    around = " ".join(words(rng, 40))
    bench = spark.createDataFrame([(1, item), (2, long), (3, "Who wrote it?"), (4, "it")], "item_id long, text string")
    edited = item[:120] + "zz" + item[121:]
    got = benchmark_leaks(docs(spark, {
        1: f"{around} {item[40:340]} {around}", 2: f"{around} {long[1013:1163]}", 3: "So: who  wrote it", 4: "who wrote item",
        5: edited}), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2), (3, 3), (3, 4), (5, 1)}
    assert [(r.item_start, r.edits, r.text_end) for r in got if r.doc_id == 5] == [(0, 2, 395)]


def test_part_of_a_long_passage_is_a_leak(spark):
    passage = " ".join(words(random.Random(5), 400))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = benchmark_leaks(docs(spark, {1: passage[900:1700]}), bench, block_chars=10)
    assert {r.doc_id for r in got.collect()} == {1}
    assert benchmark_leaks(docs(spark, {1: passage}), bench.limit(0)).count() == 0


def test_short_items_and_quotations_may_hold_errors(spark):
    passage = " ".join(words(random.Random(6), 300))
    bench = spark.createDataFrame([(1, "the capital of France is Paris"), (2, passage)], "item_id long, text string")
    texts = {1: "So the capitol of France is Paris, they say.", 2: "The capital of Spain is Madrid.",
             **{10 + i: f"see {passage[at:at + 130]} there" for i, at in enumerate(range(0, 1600, 37))}}
    got = benchmark_leaks(docs(spark, texts), bench).collect()
    assert {r.doc_id for r in got} == set(texts) - {2}


def test_licence_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
              "software and its documentation files")
    got = {r.doc_id: r for r in license_labels(docs(spark, {
        1: "Under the MIT  License; or the\nApache-License. MIT license", 2: notice, 3: None, 4: "",
        5: "license mit", 6: "gnu general public licenses", 7: "x " * 5000 + "CC-BY"})).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (10, 3, 2, 8)
    assert (got[1].base_labels, got[1].labels, got[1].score) == ("apache,mit", "apache,mit", 1.0)
    assert (got[2].n_base, got[2].first_word, got[2].base_labels, got[2].labels) == (0, None, "", "mit")
    assert 0.8 <= got[2].score <= 1
    assert [(got[i].n_words, got[i].labels, got[i].score) for i in (3, 4)] == [(0, "", 0.0)] * 2
    assert (got[5].labels, got[6].labels) == ("", "")
    assert (got[7].first_word, got[7].labels) == (5000, "cc-by")


@pytest.fixture(scope="module")
def model():
    return piece_sampling.model_bytes()


def test_samples_follow_the_draw_without_replacement(model):
    known = piece_sampling.vocabulary(model)

    def split(unit):
        if not unit:
            yield (), 0.0
        for n in range(1, len(unit) + 1):
            i = known.processor.piece_to_id(unit[:n])
            if known.processor.id_to_piece(i) == unit[:n]:
                for rest, weight in split(unit[n:]):
                    yield (i, *rest), weight + known.log_weight[i]

    ways = {a + b: math.exp(x + y) for a, x in split("▁the") for b, y in split("▁ab")}
    share = {k: v / sum(ways.values()) for k, v in ways.items()}
    n = 4000
    keys = np.random.default_rng(1).integers(0, 2**62, n).tolist()
    drawn = list(piece_sampling.sample(["the ab"] * n, keys, 3, known))
    pairs = Counter(tuple(tuple(x[0].tolist()) for x in found[:2]) for found in drawn)
    assert all(len({tuple(x[0].tolist()) for x in found}) == 3 for found in drawn)
    for a, b in itertools.permutations(sorted(share, key=share.get)[-3:], 2):
        want = share[a] * share[b] / (1 - share[a])
        assert abs(pairs[a, b] / n - want) < 5 * math.sqrt(want / n) + 0.001
    # Weighted by their inclusion, the samples add up to the whole mass.
    total = [sum(math.exp(p - q) for _, p, q in found) for found in drawn]
    assert abs(np.mean(total) - 1) < 0.02


def test_every_segmentation_is_drawn(model):
    known = piece_sampling.vocabulary(model)
    pieces = {known.processor.id_to_piece(i) for i in range(len(known.processor))}

    def ways(text):
        return sum(ways(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces) if text else 1

    for text in ("a", "the", "xq", "cat!"):
        for key in (1, 2):
            found = next(piece_sampling.sample([text], [key], 100, known))
            assert len({tuple(x[0].tolist()) for x in found}) == len(found) == min(100, ways("▁" + text)) > 1
            assert abs(sum(math.exp(p) for _, p, _ in found) - 1) < 1e-6


def test_pieces_decode_to_the_text(spark, model):
    texts = {1: "Some text,  with spaces \n\nand lines", 2: "日本語 \U0001F600 ok\t", 3: "", 4: None, 5: "word " * 3000}
    table = docs(spark, texts)
    got = piece_sampling.sample_pieces(table, model, k=3).withColumn(
        "back", piece_sampling.decoded("pieces", model)).collect()
    assert all(r.back == (texts[r.doc_id] or "") for r in got)
    assert Counter(r.doc_id for r in got)[5] == 3 and Counter(r.doc_id for r in got)[4] == 1
    assert len({tuple(r.pieces) for r in got if r.doc_id == 1}) == 3
    again = piece_sampling.sample_pieces(table.filter(F.col("doc_id") == 1).repartition(3), model, k=3)
    assert {tuple(r.pieces) for r in again.collect()} == {tuple(r.pieces) for r in got if r.doc_id == 1}
    assert piece_sampling.sample_pieces(docs(spark, []), model).count() == 0
