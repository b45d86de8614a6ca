"""Chat turns recovered from plain transcripts by a hidden Markov model.

A state is a role with whether a line opens its turn.  What is seen of a line is the speaker
marker at its start ("User:", "### Assistant", "<|system|>", "[Human]"), whether it is blank,
follows a blank line, or asks a question.  ``learn`` counts both in labelled transcripts, adding
one to every count; ``parsed_turns`` finds the likeliest states by Viterbi, so that turns
without a marker and lines that merely look like one are read by what stands around them.

Turns are rendered as ``<|role|>``, the text and ``<|end|>`` on lines of their own; these marks
within a text are broken up by a space.  Null and blank transcripts have no turns.  Without
labelled lines all states are equally likely, but for lines that open with a marker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names of speakers in transcripts and their roles.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant",
    "a": "assistant", "response": "assistant", "agent": "assistant",
}
#: (role, whether the line opens the turn)
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
_MARKER = re.compile(r"\s*(?:#{1,4}\s*(\w+)\s*:?|<\|(\w+)\|>|\[(\w+)\]:?|\*\*(\w+):?\*\*:?|(\w+)\s*:)\s*")
_MARK = re.compile(r"<(\|\w+\|>)")
_LINE_END = re.compile(r"\r\n?|\n")
_SHAPES = 8


def marker(line: str) -> tuple[str | None, int]:
    """The role that a marker at the start of the line names, and where the marker ends."""
    m = _MARKER.match(line)
    role = SPEAKERS.get(m[m.lastindex].lower()) if m else None
    return role, m.end() if role else 0


def observed(lines: list[str]) -> np.ndarray:
    """The number of what is seen of each line."""
    out, after_blank = np.zeros(len(lines), np.int64), True
    for i, line in enumerate(lines):
        blank, role = not line.strip(), marker(line)[0]
        shape = blank * 4 + after_blank * 2 + line.rstrip().endswith("?")
        out[i] = (ROLES.index(role) + 1 if role else 0) * _SHAPES + shape
        after_blank = blank
    return out


def learn(labelled: DataFrame) -> np.ndarray:
    """The log-probabilities of steps (first, from the start) and of observations by state,
    from rows whose ``lines`` are structs (line, role, opens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for lines in batch.column("lines").to_pylist():
                before = -1
                for x, o in zip(lines or [], observed([x["line"] or "" for x in lines or []])):
                    if x["role"] in ROLES:
                        state = STATES.index((x["role"], bool(x["opens"])))
                        seen[before, state] += 1
                        seen[state, len(STATES) + int(o)] += 1
                        before = state
        rows = [(a, b, n) for (a, b), n in seen.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["a", "b", "n"])

    found = (labelled.select("lines").mapInArrow(count, "a long, b long, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("n")).collect())
    n = len(STATES)
    counts = np.ones((n + 1, n + (len(ROLES) + 1) * _SHAPES))
    for i, (role, opens) in enumerate(STATES):
        if opens:
            counts[i + 1, n + (ROLES.index(role) + 1) * _SHAPES:][:_SHAPES] += 1
    for r in found:
        counts[r["a"] + 1, r["b"]] += r["n"]
    for i, (role, _) in enumerate(STATES):
        for j, (other, opens) in enumerate(STATES):
            if not opens and other != role:
                counts[i + 1, j] = 0
    counts[0, [j for j, (_, opens) in enumerate(STATES) if not opens]] = 0
    with np.errstate(divide="ignore"):
        return np.hstack([np.log(part / part.sum(axis=1, keepdims=True))
                          for part in (counts[:, :n], counts[:, n:])])


def likeliest(seen: np.ndarray, model: np.ndarray) -> list[int]:
    """The likeliest states of the lines (Viterbi)."""
    n = len(STATES)
    step, emit = model[1:, :n], model[1:, n:].T[seen]
    score, back = model[0, :n] + emit[0], np.zeros((len(seen), n), np.int64)
    for i in range(1, len(seen)):
        ways = score[:, None] + step
        back[i] = ways.argmax(axis=0)
        score = ways.max(axis=0) + emit[i]
    path = [int(score.argmax())]
    for i in range(len(seen) - 1, 0, -1):
        path.append(int(back[i, path[-1]]))
    return path[::-1]


def turns_of(transcript: str | None, model: np.ndarray) -> list[dict[str, str]]:
    """The turns (role, text) of one transcript."""
    if not (transcript or "").strip():
        return []
    lines = _LINE_END.split(transcript.strip())
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, likeliest(observed(lines), model)):
        role, opens = STATES[state]
        if opens:
            turns.append((role, []))
            line = line[marker(line)[1]:]
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(text).strip()} for role, text in turns]


def rendered(turns: list[dict[str, str]]) -> str:
    """The canonical chat text of the turns."""
    return "\n".join(f"<|{t['role']}|>\n{_MARK.sub(r'< \1', t['text'])}\n<|end|>" for t in turns)


def parsed_turns(transcript: str | Column, model: np.ndarray) -> Column:
    """A struct (turns, chat) for each transcript of a column: the array of its turns (role,
    text) and their canonical text."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, chat string")
    def parse(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            turns = [turns_of(t, model) for t in part]
            yield pd.DataFrame({"turns": turns, "chat": [rendered(t) for t in turns]})

    return parse(transcript)
