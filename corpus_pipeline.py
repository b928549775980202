"""From raw documents to mixed, tokenised training data.

Toxic documents, copies and near copies are removed, the sources are mixed by
weight, and the texts are encoded. Every stage reads all documents that the one
before it kept; its result is written as Parquet, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, exact_duplicates, mixing, near_duplicates, queries, toxicity
from shoplens.operators.components import written
from shoplens.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more.

    The model learns from the labels table and the documents of the data folder.
    """
    model = queries.fitted_toxicity(spark, sf_dir)
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < queries.TOXIC_SCORE)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the largest id.

    Of rows that repeat an id and its text one stays; rows without an id stay,
    each text once.
    """
    dropped = exact_duplicates.exact_duplicates(docs).filter("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_hash"))
    # An id may occur with another text, which is no copy.
    text_hash = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    kept = docs.join(dropped, (docs["doc_id"] == F.col("_id")) & (text_hash == F.col("_hash")), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Rows without an id and documents without words always stay, and so do rows
    whose id occurs with several texts, as it does not tell which one is the copy.
    """
    groups = near_duplicates.similar_documents(docs)
    copies = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("group_id").alias("group_id"))
    return docs.join(copies.filter("n = 1 AND doc_id <> group_id").select("doc_id"), "doc_id", "left_anti")


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources by weight.

    Files and their rows follow that order, so reading them one after the other
    gives the mixture. No document is dropped or repeated.
    """
    place = "_place_in_mixture"
    mixed = mixing.mix_sources(docs, position_col=place)
    return mixed.repartitionByRange(place).sortWithinPartitions(place).drop(place)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the size of the decoded text.

    ``docs`` is a table that Spark wrote. Scans read its files in any order, so
    each document's place among them (task, file and row) becomes its
    ``position``, and the result is in that order. Only ids are sorted, not texts.
    """
    ranks = queries.tokenizer_path("byte_bpe_50k.tiktoken")
    name = F.col("_metadata.file_name")
    position = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("task"),
                        F.regexp_extract(name, r"-c(\d+)\.", 1).cast("int").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    placed = docs.select(F.struct("doc_id", position.alias("position")).alias("key"), "text")
    tokens = bpe.encode(placed, ranks, id_col="key", decoded=True).select(
        "key.doc_id", "key.position", "ids", F.size("ids").alias("n_tokens"),
        F.length("decoded").alias("n_bytes"))
    return written(tokens, "tokens").repartitionByRange("position").sortWithinPartitions("position")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", in_mixed_order),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
