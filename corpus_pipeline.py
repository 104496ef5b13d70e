"""Prepare documents for training a language model, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.llm.mixing import mix_sources
from ridgeway.llm.near_copies import without_near_copies
from ridgeway.llm.packing import pack_documents
from ridgeway.llm.span_dedup import remove_repeated_spans
from ridgeway.llm.storage import written
from ridgeway.llm.toxicity import judge_toxicity
from ridgeway.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not judged toxic."""
    judged = judge_toxicity(docs, read_table(spark, data_dir, "labels"))
    return judged.where("NOT is_toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_copies(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those left empty go.

    A character of which only some bytes are removed goes as a whole.
    """
    cut = remove_repeated_spans(docs)
    text = F.when(F.col("spans.n_removed") > 0, F.replace(F.make_valid_utf8(F.col("spans.kept").cast("string")), F.lit("\uFFFD"), F.lit("")))
    changed = cut.withColumn("text", F.coalesce(text, "text")).where("spans.n_removed = 0 OR text <> ''")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in whole documents.

    A part of a document that the mix takes counts as one document with that probability.
    Documents without words stay.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    share = F.coalesce(F.try_divide("taken", "size"), F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = taken.select(F.col("doc_id").alias("of"), F.floor(share + draw).cast("int").alias("times")).where("times > 0")
    return docs.join(times, F.col("doc_id").eqNullSafe(F.col("of"))).withColumn(
        "time", F.explode(F.sequence(F.lit(1), "times"))
    ).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated spans", cut_repeated_spans),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
