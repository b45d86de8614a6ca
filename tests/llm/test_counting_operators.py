"""Token alignment, personal data and ranked search against plain Python on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import personal_data, ranked_search, token_alignment
from tidemark.llm.personal_data import known_spans
from tidemark.llm.ranked_search import best_documents

#: Extra columns bear names that the operators use themselves.
DOCS = "doc_id long, text string, row string, pairs string, n string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], DOCS)


# ---------------------------------------------------------------- alignment

def plain_alignment(texts, a, b):
    """Groups, links and their counts by comparing every token with every other one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable}
    byte |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    links, groups = {}, {}
    for key, text in texts:
        links[key], groups[key] = [], []
        if not text:
            continue
        tokens = []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        tokens.append([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids])
        tokens.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
            continue
        spans = []
        for side in tokens:
            at, out = 0, []
            for i, t in side:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        links[key] = [(i, j) for i, lo, hi in spans[0] for j, low, high in spans[1] if lo < high and low < hi]
        start = 0
        for end in sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]}):
            groups[key].append([[i for i, lo, hi in side if start <= lo and hi <= end] for side in spans])
            start = end
    return links, groups


@pytest.mark.parametrize("slice_pairs", [token_alignment.SLICE, 40])
def test_alignment_equals_brute_force(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(token_alignment, "HELD", 60)  # sums are passed on in several parts
    monkeypatch.setattr(token_alignment, "ROW", 7)
    files = token_alignment.tokenizer_files()
    a = Tokenizer.from_str(files[0].decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    texts = [(0, None), (1, ""), (2, " "), (3, "the"), (4, "the"), (5, "a <|endoftext|> <s> b</s>"),
             (6, "unbelievable antidisestablishmentarianism"), (7, "café 你好 \U0001f600\x00\n\n\t  x"),
             (8, "a literal ▁ mark"), (8, "a literal ▁ mark"), (9, "1234567 12.50 don't DON'T"),
             (10, "the " * 40), (11, "   leading and   inner   spaces   "), (None, "no id")]
    texts = [(10**6 if k is None else k, t) for k, t in texts]
    links, groups = plain_alignment(texts, a, b)
    count = Counter(pair for key, _ in texts for pair in links[key])
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    want = []
    for key, _ in texts:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[key])
        want.append((key, sum(len(g[0]) for g in groups[key]), sum(len(g[1]) for g in groups[key]),
                     len(groups[key]), len(links[key]), sum(count[p] == most[p[1]] for p in links[key]),
                     sum(count[p] for p in links[key]),
                     hashlib.sha256(written.encode()).hexdigest() if written else ""))
    got = token_alignment.aligned_documents(docs(spark, texts), files, slice_pairs)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum(w[1] > 0 for w in want) == len(texts) - 4  # all but null, empty and the literal mark


def test_alignment_of_no_documents(spark):
    files = token_alignment.tokenizer_files()
    assert token_alignment.aligned_documents(docs(spark, [(0, "x")]).limit(0), files).count() == 0
    only_empty = token_alignment.aligned_documents(docs(spark, [(0, None)]), files).collect()
    assert [tuple(r) for r in only_empty] == [(0, 0, 0, 0, 0, 0, 0, "")]


# ---------------------------------------------------------------- personal data

def plain_spans(text):
    """Each format as one regular expression, with its checks."""
    def digits(s):
        return re.sub(r"[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, d in enumerate(reversed(digits(s))):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(s)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text)
            if fits(m.group())]


def test_known_formats_equal_their_rules():
    rng = random.Random(5)
    # Made-up fragments that meet in odd ways; none is a real address or number.
    parts = ["a@b.c", "@", ".", "1.2.3.4", "256.1.1.1", "007.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999",
             "+", "-", " ", "_x", "@d.e-f.g", "12", "é", " ", "5500-0000-0000-0004", "%", "(", "\n", "7"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert known_spans(text) == plain_spans(text), text
        spans = sorted(personal_data._other_tokens(text, known_spans(text)))
        assert all(hi <= lo for (_, hi), (lo, _) in zip(spans, spans[1:]))


def test_long_runs_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1", "1 ", "@", "+1("):
        text = part * 200_000
        known = known_spans(text)
        assert sum(1 for _ in personal_data._other_tokens(text, known)) <= len(text)


def test_patterns_find_unseen_identifiers(spark):
    # Made-up contacts; the last ones lack a country code or are written out.
    seeds = [f"please call me on +1 (555) 010-99{i:02d} today" for i in range(12)]
    unseen = ["you may call me on 555 0199 today or not", "so call me on 555-0142 today"]
    other = ["it costs 12345 in total", "version 20.41 is out", *["room 12345 today"] * 20]
    texts = list(enumerate([*seeds, *unseen, *other, None, "", "x" * 100_000 + " 12345"]))
    got = {r.doc_id: r for r in personal_data.personal_data(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for key, text in texts:
        base = ",".join(f"{personal_data.KINDS[k]}:{lo}:{hi}" for k, lo, hi in plain_spans(text or ""))
        assert got[key].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert got[key].n_phone == base.count("phone")
        if text in unseen:
            found = re.search("555.01[0-9]+", text)
            assert got[key].spans == f"phone:{found.start()}:{found.end()}" and base == ""
        else:
            assert got[key].spans == base
    assert personal_data.personal_data(docs(spark, texts).limit(0)).count() == 0


def test_copies_are_no_proof(spark):
    texts = [(i, "please call me on +1 (555) 010-9900 today") for i in range(20)] + [(99, "call me on 555 0199")]
    got = personal_data.personal_data(docs(spark, texts)).where("doc_id = 99").first()
    assert got.spans == ""


# ---------------------------------------------------------------- ranked search

def plain_ranking(texts, items, k):
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(key, Counter(terms(t))) for key, t in texts]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for key, c in held:
            m = 75 + 25 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, key))
        out |= {(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_chars", [ranked_search.BLOCK_CHARS, 50])
def test_ranking_equals_brute_force(spark, block_chars):
    rng = random.Random(6)
    words = ["the", "The", "naïve", "É", "é", "x1", "seven", "eight", "o'clock", "a_b", "nine"]
    texts = [(i, " ".join(rng.choices(words, weights=range(11, 0, -1), k=rng.randrange(1, 30)))) for i in range(80)]
    texts += [(100 + i, "seven seven") for i in range(30)] + [(200, None), (201, ""), (202, "--"), (203, "the " * 5000)]
    items = [(0, "Seven the the nine"), (1, "eight"), (2, None), (3, "unknown"), (4, "a_b O'CLOCK É"), (5, "the")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items + items[:2]], "item_id long, text string, rank string")
    got = best_documents(docs(spark, texts).repartition(5), table, 20, block_chars).collect()
    want = plain_ranking(texts, items, 20)
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in got} == want and len(got) == len(want)


def test_ranking_without_rows(spark):
    table = spark.createDataFrame([(1, "x")], "item_id long, text string")
    some = docs(spark, [(1, "x"), (2, "y")])
    assert best_documents(some.limit(0), table).count() == 0
    assert best_documents(some, table.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(some, table).collect()] == [(1, 1, 1)]
