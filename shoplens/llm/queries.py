"""Corpus queries: each applies one operator, with production settings, to a whole data folder.

Every function takes ``(spark, data_dir)`` and returns ids with compact digests
of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (bpe, exact_duplicates, host_trust, mixing, near_duplicates, personal_data,
               quality, ranked_search, repeated_passages, source_divergence, token_counts,
               toxicity)

TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7
PAGE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                       tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoded bytes, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       _sha256(F.col("kept_text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, links and group of every document under a five-word Jaccard similarity of 0.8."""
    return near_duplicates.similar_documents(read_table(spark, data_dir, "documents"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def documents_in_mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every document in an order that mixes the sources by weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def _held_out() -> Column:
    """One document in three is never used to fit a model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.filter(~_held_out()))
    return _judged(quality.score_quality(docs, model), 0.5)


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Toxicity model learned from the labels of two thirds of the documents."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.fit_toxicity(docs, labels.filter(~_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    model = fitted_toxicity(spark, data_dir)
    return _judged(toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model),
                   TOXIC_SCORE)


def _written_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    kinds = F.create_map(*(F.lit(x) for i, k in enumerate(personal_data.KINDS) for x in (k, i)))
    merged = F.array_sort(
        F.concat("strict", "added"),
        lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(kinds[a["kind"]] - kinds[b["kind"]])).cast("int"))
    found = found.withColumn("_kinds", F.col("strict.kind"))
    counts = [(F.size("_kinds") - F.size(F.array_remove("_kinds", k))).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(_written_spans(F.col("strict"))).alias("base_sha256"),
                        _written_spans(merged).alias("spans"))


def documents_matching_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))


def differences_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms typical of each."""
    return source_divergence.compare_sources(read_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by rules for addresses and the trust in its host."""
    return host_trust.judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)
