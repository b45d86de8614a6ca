"""From raw documents to encoded training text, in stages that each read the last one's output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language
from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.piece_sampling import model_bytes, sample_pieces
from tidemark.llm.shared import stored

#: Words that a benchmark item needs for its place in a document to be a leak.
LEAST_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with letters, but for those torn between languages or in an unknown one.

    Null texts and texts without letters go.  Repeated rows are judged alike."""
    known = language.learn(docs)
    return docs.filter(language.clear_language("text", known))


KEYS = ["id", "no_id", "text_key"]


def _keys(text_key: Column) -> list[Column]:
    """What tells a document: its id, which may be missing, and its text."""
    values = (F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), text_key)
    return [value.alias(name) for value, name in zip(values, KEYS)]


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one struct, whatever its columns, with its keys."""
    return docs.select(F.struct("*").alias("doc"), *_keys(F.xxhash64("text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of repeated rows one stays, documents without an id included; so do all different texts too
    short to be compared.  The texts are moved once: one set of keys serves both steps."""
    groups = near_duplicates(docs)
    alone = F.coalesce("component_key", F.xxhash64("doc_id", "text_key"))
    kept = (groups.groupBy(F.col("component_key").isNull(), alone)
            .agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
            .select("first.*").select(*_keys(F.col("text_key"))))
    return (_keyed(docs).join(stored(kept, "kept-documents").hint("merge"), KEYS, "left_semi")
            .dropDuplicates(KEYS).select("doc.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark.

    Items of fewer than ``LEAST_WORDS`` words are common speech and give no document away.  Null and
    empty texts stay, and so do all documents if the benchmark is empty."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    telling = benchmark.filter(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_WORDS)
    leaks = benchmark_leaks(docs, telling).select(*_keys(F.col("text_key"))).distinct()
    return _keyed(docs).join(stored(leaks, "leaks"), KEYS, "left_anti").select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece encodings of the documents; of null and empty texts one, without pieces."""
    return sample_pieces(docs, model_bytes())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
