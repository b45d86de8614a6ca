"""Good and bad pages, told by marks that are learned from labelled documents.

A mark is a word, the shape of a token (``a***``, ``A!!``) or a run of one repeated token.  It
tells a bad text if nearly all labelled texts that hold it are bad: the lower bound of their
share, by Wilson's interval, is at least ``least_share``.  A page is bad if its own text holds
a mark.

Markup, scripts, styles and menus of a page are no part of its text.  Null and empty texts hold
no mark.  Copies of a labelled text count once, as bad if any is.  Everything is a DataFrame
operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

#: What isn't closed lasts to the end of the page, so that no part of it is searched twice.
_NOT_TEXT = (r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|header|footer|aside)\b.*?(?:</\1\s*>|\z)"
             r"|<[/!a-z][^>]*(?:>|\z)")
_REPEATED = r"(?<!\S)(\S++)(?:\s++\1(?!\S)){3}"
_REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def text_of(markup: str | Column) -> Column:
    """What a page says, without its markup."""
    text = F.regexp_replace(markup, _NOT_TEXT, " ")
    for reference, char in _REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(char))
    return text


def features(text: str | Column) -> Column:
    """The distinct words and token shapes of a text, and whether a token is repeated at once."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    shapes = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}{2,}", "A"), r"\p{Lu}?\p{Ll}+", "a")
    repeated = F.when(text.rlike(_REPEATED), F.array(F.lit("a a"))).otherwise(F.array().cast("array<string>"))
    found = F.concat(F.split(F.lower(text), r"[^\p{L}]+"), F.split(shapes, r"\s+"), repeated)
    return F.array_remove(F.array_distinct(found), "")


def bad_marks(documents: DataFrame, labels: DataFrame, least_share: float = 0.8,
              deviations: float = 1.64) -> DataFrame:
    """The marks (mark) of the bad texts among ``documents`` (doc_id, text), which ``labels``
    (doc_id, bad) tells."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("key")).join(labels, "doc_id")
    once = keys.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max(F.col("bad").cast("int")).alias("bad"))
    # Texts are moved once only, by their ids.
    once = documents.select("doc_id", "text").join(once.hint("merge"), "doc_id").filter(F.xxhash64("text") == F.col("key"))
    counts = (once.select("bad", F.explode(features("text")).alias("mark"))
              .groupBy("mark").agg(F.count("bad").alias("n"), F.avg("bad").alias("share")))
    n, share, z = F.col("n"), F.col("share"), deviations
    bound = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return counts.filter((n > 0) & (bound >= least_share)).select("mark")


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A row (page_id, bad) for every page (page_id, html), by the marks of bad documents."""
    marks = F.broadcast(stored(bad_marks(documents, labels), "marks"))
    words = pages.select("page_id", F.explode_outer(features(text_of("html"))).alias("mark"))
    return (words.join(marks.withColumn("known", F.lit(True)), "mark", "left")
            .groupBy("page_id").agg(F.coalesce(F.max("known"), F.lit(False)).alias("bad")))
