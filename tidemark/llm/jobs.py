"""The operators applied to a folder of tables.

Each job takes the session and the folder that holds ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels`` as Parquet, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, warc
from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.impact_search import top_inner_products
from tidemark.llm.licenses import license_labels
from tidemark.llm.main_text import main_text_of
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.page_outcomes import page_outcomes
from tidemark.llm.personal_data import personal_data
from tidemark.llm.piece_sampling import model_bytes, sample_pieces
from tidemark.llm.ranked_search import best_documents
from tidemark.llm.token_alignment import aligned_documents, tokenizer_files
from tidemark.llm.url_reputation import judge_urls
from tidemark.sources.sinks import workspace

#: Url rules and their verdicts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest inner product for every 50th embedding."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by url rules and host reputation; a page is bad if its own
    text bears the marks of the documents that are labelled toxic or of low quality."""
    bad = F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", bad.alias("bad"))
    pages = _table(spark, folder, "pages")
    outcomes = page_outcomes(pages, _table(spark, folder, "documents"), labels)
    return judge_urls(pages, outcomes, URL_RULES)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of 4 words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages in every document."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, as these tell it when read back."""
    path = workspace(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).drop("url", "payload")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = _table(spark, folder, "documents")
    known = language.learn(documents.filter(~held_out("doc_id")))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"),
                             language.language_of("text", known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return license_labels(_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled SentencePiece encodings of every document."""
    return sample_pieces(_table(spark, folder, "documents"), model_bytes())


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in every document."""
    return aligned_documents(_table(spark, folder, "documents"), tokenizer_files())


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that are lexically closest to every benchmark item."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
