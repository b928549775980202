"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled import SAMPLE_ROWS, labelled_texts, sigmoid
from .pretokens import NUMBER, OTHER, SENTINEL, class_table, code_points
from .textmap import map_texts, word_hashes

SHRINKAGE = 0.1


@cache
def _upper_case() -> np.ndarray:
    return np.array([unicodedata.category(chr(c)) == "Lu" for c in range(SENTINEL)] + [False])


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics per text.

    Logs of: number of words, characters per word, shares of capitals, signs,
    digits and line breaks among characters, and shares of distinct words,
    distinct word pairs and immediate repeats among words. Added constants keep
    the shares of very short texts near those of ordinary prose.
    """
    points = code_points(texts)
    classes = class_table()[points]
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64)

    words, counts = word_hashes([t.encode() for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    inside = owner[:-1] == owner[1:]

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, of))
        v, o = values[order], of[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
        return np.bincount(o[new], minlength=len(texts))

    repeats = np.bincount(owner[:-1][inside & (words[:-1] == words[1:])], minlength=len(texts))
    return np.column_stack([
        np.log1p(counts),
        np.log((lengths + 60) / (counts + 10)),
        np.log((count(_upper_case()[points]) + 2) / (lengths + 100)),
        np.log((count(classes == OTHER) + 3) / (lengths + 100)),
        np.log((count(classes == NUMBER) + 1) / (lengths + 100)),
        np.log((count(points == 0x0A) + 1) / (lengths + 200)),
        np.log((distinct(words, owner) + 20) / (counts + 20)),
        np.log((distinct(pairs[inside], owner[:-1][inside]) + 20) / (counts + 20)),
        np.log((repeats + 1) / (counts + 100))])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes; each keeps its mean, inverse Cholesky factor and log weight."""

    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE
            ) -> QuadraticDiscriminant:
        """Class covariances are shrunk towards the diagonal of the pooled one.

        With fewer than two rows of a class, the model scores everything 0.5.
        """
        if min((y == 0).sum(), (y == 1).sum()) < 2:
            return cls(())
        pooled = np.diag(x.var(axis=0) + 1e-6)
        out = []
        for label in (0, 1):
            rows = x[y == label]
            covariance = (1 - shrinkage) * np.cov(rows.T) + shrinkage * pooled
            factor = np.linalg.cholesky(covariance)
            weight = np.log(len(rows) / len(x)) - np.log(np.diag(factor)).sum()
            out.append((rows.mean(axis=0), np.linalg.inv(factor), float(weight)))
        return cls(tuple(out))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the log densities."""
        if not self.classes:
            return np.full(len(x), 0.5)
        low, high = (weight - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1)
                     for mean, inverse, weight in self.classes)
        return sigmoid(high - low)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
                ) -> QuadraticDiscriminant:
    """Fit on at most ``sample_rows`` labelled documents; only their statistics reach the driver."""
    def start():
        return lambda texts: [pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))]
    sample = labelled_texts(docs, labels, label_col, sample_rows, id_col, text_col)
    rows = map_texts(sample, start, "x array<double>", "_label", "_text").collect()
    if not rows:
        return QuadraticDiscriminant(())
    x = np.array([r.x for r in rows])
    return QuadraticDiscriminant.fit(x, np.array([r[0] for r in rows]))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score of every text: id and ``score``, the probability of good quality.

    Whole texts are read. NULL and empty texts get the score of an empty text;
    repeated rows get equal scores; an empty table gives an empty result.
    """
    def start():
        return lambda texts: [pa.array(model.score(text_statistics(texts)))]
    return map_texts(docs, start, "score double", id_col, text_col)
