"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 40_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str,
                   rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
                   ) -> DataFrame:
    """``_text`` and ``_label`` (0 or 1) of at most ``rows`` labelled documents.

    The sample is the same for the same ids: those with the lowest hashes. Only
    its ids and labels (at most ``rows`` of them) are broadcast.
    """
    label = F.col(label_col).cast("int")
    sample = labels.filter(label.isin(0, 1)).select(F.col(id_col).alias("_id"), label.alias("_label"))
    sample = sample.orderBy(F.xxhash64("_id"), "_label").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    return texts.join(F.broadcast(sample), "_id").select("_text", "_label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
