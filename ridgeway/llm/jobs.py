"""The corpus jobs: each applies one operator to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.llm.html_text import extract_text
from ridgeway.llm.license_scan import scan_licenses
from ridgeway.llm.mixing import mix_sources
from ridgeway.llm.near_copies import near_copy_classes
from ridgeway.llm.packing import pack_documents
from ridgeway.llm.passage_automata import remove_repeated_passages
from ridgeway.llm.quality_rules import judge_quality
from ridgeway.llm.span_dedup import remove_repeated_spans
from ridgeway.llm.top_products import largest_products, scaled_vectors
from ridgeway.llm.toxicity import judge_toxicity
from ridgeway.llm.url_filter import filter_urls
from ridgeway.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl the address of every web page."""
    return filter_urls(read_table(spark, data_dir, "pages"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return judge_toxicity(docs, read_table(spark, data_dir, "labels")).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all vectors."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return largest_products(vectors, F.col("vec_id") % 50 == 0)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    cut = remove_repeated_spans(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "spans.n_removed",
        "spans.n_spans",
        F.sha2("spans.kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of words that earlier ones have."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    kept = F.sha2(F.col("passages.kept").cast("binary"), 256)
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", kept.alias("kept_sha256"))
