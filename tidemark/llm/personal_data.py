r"""Personal data in texts: known formats, and what stands where known formats usually stand.

Emails, IP addresses, card and phone numbers with a clear format are found by rules.  They are the
seeds of a bootstrap for identifiers that no rule describes, such as a phone number without its
country code in "reach me on 555 0199 anytime":

1. Each seed induces lexical *patterns*: the two words before it, and the word on either side.
2. Patterns and the *instances* that fill them (seeds and other tokens with a digit or ``@``) form
   a graph.  In rounds, a pattern of a kind is trusted by the share of its instances that are
   known to be of that kind, and an instance by the patterns that it fills.
3. Tokens in patterns trusted to at least ``TRUSTED`` are reported as the pattern's kind.

Each distinct instance of a pattern counts once, so copied documents prove nothing, and a pattern
needs ``SUPPORT`` known instances.  The graph is a table; its hot nodes are split by Spark's
adaptive joins, and no part of it is gathered in one place.

Positions count characters.  Matches of one kind don't overlap; what the rules find always stays,
and a token that overlaps it isn't looked at.  Null and empty texts hold nothing.  Repeated rows
are each reported.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")
#: Known instances that a pattern needs, its trust to report tokens, and rounds over the graph.
SUPPORT, TRUSTED, ROUNDS = 3, 0.6, 3
#: Characters before and after an entity in which its neighbouring words are looked for.
NEAR = 80

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = frozenset("\"'<>,;:()[]{}|=")
_SIGN = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[0-9.-]+(?: [0-9][0-9.-]{2,})*(?![^\s\"'<>,;:()\[\]{}|=])|[^\s\"'<>,;:()\[\]{}|=]+")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def known_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything with a known format, by kind and place."""
    out = [(0, *span) for span in _emails(text)]
    if not _SIGN.search(text):
        return out
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append((1, *m.span()))
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(re.findall("[0-9]+", m.group()))
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                out.append((kind, *m.span()))
    return out


def _is_break(c: str) -> bool:
    return c in _MARKS or c.isspace()


def _other_tokens(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens of 5 characters or more that hold a digit or @ and don't touch a known span."""
    edge = 0
    for lo, hi in [*sorted(span[1:] for span in known), (len(text), len(text))]:
        end = edge
        while sign := _SIGN.search(text, end, lo):
            start = sign.start()
            while start > end and not _is_break(text[start - 1]):
                start -= 1
            end = _TOKEN.match(text, start, lo).end()
            token = text[start:end].rstrip(".!?-")
            if len(token) >= 5 and not (0 < start == edge or end == lo < len(text)):
                yield start, start + len(token)
        edge = max(edge, hi)


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = _WORD.findall(text[max(0, start - NEAR):start].lower())[-2:]
    after = _WORD.findall(text[end:end + NEAR].lower())[:1]
    return ([f"{before[0]} {before[1]} _"] if len(before) == 2 else []) + (
        [f"{before[-1]} _ {after[0]}"] if before and after else [])


def entities(documents: DataFrame) -> DataFrame:
    """For each document its known spans, and all entities with the patterns that they fill:
    row, doc_id, known, entities; ``kind`` is null for entities without a known format."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())])
    entity = pa.struct([*span, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, around = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                spans.append([dict(zip(("kind", "start", "stop"), s)) for s in known])
                around.append([
                    {"kind": kind, "start": lo, "stop": hi, "instance": text[lo:hi].lower(), "patterns": p}
                    for kind, lo, hi in [*known, *((None, *t) for t in _other_tokens(text, known))]
                    if (p := _patterns(text, lo, hi))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(spans, pa.list_(span)),
                 pa.array(around, pa.list_(entity))], ["row", "doc_id", "known", "entities"])

    place = "kind: int, start: bigint, stop: bigint"
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        find, f"row long, doc_id long, known array<struct<{place}>>, entities array<struct<{place}, "
              "instance: string, patterns: array<string>>>")


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, trust) of the patterns that lead to a kind of personal data, from rows
    (kind, instance, patterns)."""
    edges = stored(found.select("kind", "instance", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "instance").agg(F.min("kind").alias("kind")), "pattern-edges")
    size = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = edges.filter("kind is not null").groupBy("instance").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("trust"))
    known = seeds
    for _ in range(rounds):
        votes = (edges.drop("kind").join(known, "instance").groupBy("pattern", "kind")
                 .agg(F.sum("trust").alias("votes"), F.count("*").alias("known"))
                 .filter(F.col("known") >= SUPPORT))
        patterns = stored(votes.join(size, "pattern").select(
            "pattern", "kind", (F.col("votes") / F.col("n")).alias("trust")).filter("trust >= 0.5"),
            "trusted-patterns")
        # An instance is doubted only if all its patterns are.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))
        reached = (edges.filter("kind is null").drop("kind").join(patterns, "pattern")
                   .groupBy("instance", "kind").agg((1 - doubt).alias("trust"))
                   .groupBy("instance").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"),
                                            F.max("trust").alias("trust")))
        known = seeds.union(reached.join(seeds, "instance", "left_anti"))
    return patterns


def _number_of(kind: int) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data(documents: DataFrame, trusted: float = TRUSTED) -> DataFrame:
    """For each document (doc_id, text): how many spans of each known format it holds
    (``n_<kind>``), a digest of these, and all ``spans``, those found by patterns included."""
    rows = stored(entities(documents), "entities")
    every = rows.select("row", F.inline("entities"))
    patterns = trusted_patterns(every.select("kind", "instance", "patterns"))
    more = (every.filter("kind is null").select("row", "start", "stop", F.explode("patterns").alias("pattern"))
            .join(patterns.filter(F.col("trust") >= trusted), "pattern")
            .groupBy("row", "start", "stop")
            .agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
            .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("more")))
    base = F.array_sort("known")
    spans = F.array_sort(F.concat("known", F.coalesce("more", F.array())))
    counts = [_number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return rows.drop("entities").join(more, "row", "left").select(
        "doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(spans).alias("spans"))
