"""Finding identical texts by progressive refinement, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import written

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of identical texts: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Documents are grouped by length, those that share a length by a hash of
    their first 256 characters, and those that share that too by the SHA-256 of
    the whole text. Of each group the row with the largest id is kept. Text is
    read once; only lengths and hashes are shuffled, and groups are counted
    before the shuffle, so a text that fills a third of the table costs no more
    than any other.

    NULL counts as empty text. Rows that repeat an id and its text are all
    marked alike and counted each. Rows without an id are never kept if their
    text occurs with one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = written(docs.select(
        F.col(id_col), F.octet_length(text).alias("_length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_prefix"),
        F.sha2(text, 256).alias("text_sha256")), "text-hashes")

    def shared(candidates: DataFrame, *keys: str) -> DataFrame:
        return candidates.groupBy(*keys).count().filter("count > 1").select(*keys)

    same_length = rows.join(shared(rows, "_length"), "_length", "left_semi")
    same_prefix = same_length.join(shared(same_length, "_length", "_prefix"),
                                   ["_length", "_prefix"], "left_semi")
    groups = same_prefix.groupBy("text_sha256").agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    keep = F.coalesce("keep_id", id_col)
    return rows.join(groups, "text_sha256", "left").select(
        id_col, keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(id_col) == keep, keep.isNull()).alias("kept"), "text_sha256")
