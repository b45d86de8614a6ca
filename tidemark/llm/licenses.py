"""Licence phrases and notices in texts by an exact set-similarity join.

A *phrase* is a place where its words stand one after the other.  A *notice* is a template
whose distinct words a block of the text, half as long again as the template at most, must
hold to the share ``CONTAINMENT``.  Both are found alike:

1. The template words are ordered by how often all texts hold them.
2. A block that holds k of a template's n words must hold one of its n - k + 1 rarest: only
   these words lead to candidates.
3. The length filter passes over texts shorter than k words, and the positional filter over
   blocks with fewer than k template words around the rare one.
4. What remains is checked exactly.

Words are runs of a-z, 0-9 and characters outside ASCII, after A-Z became lower case.  Null
and empty texts have no words, no labels and score 0.  Repeated rows are judged alike, and
other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import word_hashes

WORDS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
CONTAINMENT = 0.8

#: Phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at": "apache",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


class Template(NamedTuple):
    label: str
    words: np.ndarray
    phrase: bool
    least: int
    rare: np.ndarray


def templates(phrases: dict[str, str], notices: dict[str, str], frequency: dict[int, int],
              containment: float = CONTAINMENT) -> list[Template]:
    """The templates with the rare words that lead to candidates, by ``frequency``."""
    out = []
    for source, phrase in ((phrases, True), (notices, False)):
        for text, label in source.items():
            words = word_hashes(text, WORDS)
            distinct = sorted(set(words.tolist()), key=lambda w: (frequency.get(w, 0), w))
            least = len(distinct) if phrase else math.ceil(containment * len(distinct))
            out.append(Template(label, words, phrase, least,
                                np.array(distinct[:len(distinct) - least + 1], np.uint64)))
    return out


def _best_block(at: np.ndarray, word: np.ndarray, size: int) -> int:
    """The most distinct words in any ``size`` positions in a row."""
    held, best, lo = Counter(), 0, 0
    for hi in range(len(at)):
        held[word[hi]] += 1
        while at[hi] - at[lo] >= size:
            held[word[lo]] -= 1
            if not held[word[lo]]:
                del held[word[lo]]
            lo += 1
        best = max(best, len(held))
    return best


def scan(text: str | None, known: list[Template], vocabulary: np.ndarray) -> tuple:
    """(words, phrase places, first and last start of a phrase, its labels, all labels,
    score) of one text; ``vocabulary`` holds the sorted template words."""
    words = word_hashes(text or "", WORDS)
    spot = np.flatnonzero(vocabulary[np.minimum(np.searchsorted(vocabulary, words),
                                                len(vocabulary) - 1)] == words)
    near = words[spot]
    starts, base, extra, score = [], set(), set(), 0.0
    for t in known if len(spot) else []:
        rare = spot[np.isin(near, t.rare)]
        if not len(rare) or len(words) < t.least:
            continue
        if t.phrase:
            offset = int(np.flatnonzero(t.words == t.rare[0])[0])
            begin = rare - offset
            begin = begin[(begin >= 0) & (begin + len(t.words) <= len(words))]
            places = begin[(words[begin[:, None] + np.arange(len(t.words))] == t.words).all(axis=1)]
            if len(places):
                starts += places.tolist()
                base.add(t.label)
                score = 1.0
            continue
        size = len(t.words) * 3 // 2
        own = np.isin(near, t.words)
        at, word = spot[own], near[own]
        around = np.searchsorted(at, rare + size) - np.searchsorted(at, rare - size, "right")
        if (around < t.least).all():
            continue
        best = _best_block(at, word.tolist(), size)
        if best >= t.least:
            extra.add(t.label)
            score = max(score, best / len(set(t.words.tolist())))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | extra)), score)


def license_labels(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                   notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels and score (the largest share of a template's words in one block)."""
    texts = documents.select("doc_id", "text")
    vocabulary = np.unique(np.concatenate([word_hashes(t, WORDS) for t in (*phrases, *notices)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                words = word_hashes(text.as_py() or "", WORDS)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == words], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()),
                                          pa.array(total)], ["word", "n"])

    counts = (texts.select("text").mapInArrow(count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    known = templates(phrases, notices, {int(vocabulary[r["word"]]): r["n"] for r in counts})
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
             "score"]
    types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py(), known, vocabulary) for t in batch.column("text")]
            columns = zip(*found) if found else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return texts.mapInArrow(label, "doc_id long, n_words long, n_base long, first_word long, "
                                   "last_word long, base_labels string, labels string, "
                                   "score double")
