"""Toxicity of documents from a learned lexicon, misspellings and quotation included."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fuzzy_lexicon import FuzzyLexicon
from .labelled import SAMPLE_ROWS, labelled_texts, sigmoid
from .near_duplicates import NGRAM_WORDS, ngram_hashes
from .textmap import map_texts, plain_words

MAX_TERMS = 2000
LEAST_TEXTS, LEAST_SHARE = 5, 0.01  # toxic texts that must hold a term, and their share
LEAST_RATIO = 20  # how much more frequent a term must be in toxic texts
STEM_LETTERS = (4, 5, 6)
WORD_LETTERS = 5  # words of this length also count with any ending
LONG_WORD = 8  # so long that a missing or doubled letter hardly makes another word
EDIT_FACTOR = 0.6  # evidence left per edit
LEAST_PROOF = 0.5  # how much evidence doubtful misspellings can add by themselves
QUOTED_FACTOR = 0.15  # evidence left of a quoted term
CONTEXT_WORDS = 4
# Words that announce a quotation or a mention of a word.
REPORTING = frozenset("called calling said says word words term quote quoted wrote slur insult"
                      .split())
QUOTE_MARKS = {ord(c): ' " ' for c in '"“”„«»'}
DRAWN_OUT = re.compile(r"([^\W\d_])\1{2,}")
OUTER_SIGNS = punctuation + "“”„«»‘’…–—¿¡"
CACHED_WORDS = 300_000
# Signs that stand for letters; those that only hide a letter stand for any.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "+": "t", "€": "e"}
FIRST_LOOKALIKE = {ord(sign): letters[0] for sign, letters in LOOKALIKES.items()}
HIDING = frozenset("*#_?%&~^")


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (a trailing ``*`` marks a stem) and a logistic curve over the evidence."""

    terms: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.5)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Scores from rows of evidence as ``Evidence`` returns them."""
        return sigmoid(np.column_stack([np.ones(len(evidence)), evidence]) @ np.array(self.curve))


def disguised(word: str, term: str) -> bool:
    """Whether a word is a term on purpose or by a slip, not another word that resembles it.

    Signs stand for letters ("1diot"), a letter is drawn out ("loooser"), or a
    long term lacks or doubles one letter ("worthles").
    """
    if len(word) == len(term) and all(
            a == b or a in HIDING or b in LOOKALIKES.get(a, "") for a, b in zip(word, term)):
        return True
    if not word.isalpha():
        return False
    longer, shorter = sorted((word, term), key=len, reverse=True)
    drawn_out = len(word) >= len(term) and _single(word) == _single(term)
    if len(term) < LONG_WORD:
        return drawn_out and len(word) >= len(term) + 2
    return drawn_out or longer == term and any(
        longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def _single(word: str) -> str:
    return "".join(letter for letter, _ in groupby(word))


class Evidence:
    """Adds up the weights of the lexicon terms found in texts.

    Words that merely resemble a term count for little on their own, however
    many there are: "closer" and "laser" are no insults. Next to sure terms they
    count up to as much as those.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms, self.lexicon = terms, FuzzyLexicon(terms)
        self.known: dict[str, tuple[float, float]] = {}
        self.harmless: set[str] = set()

    def weight(self, word: str) -> tuple[float, float]:
        """Sure and doubtful weight of the closest term, less for each edit.

        Signs around the word do not count. Those inside may stand for letters
        or join several words: the reading with more weight holds.
        """
        if word in self.harmless:
            return 0.0, 0.0
        weight = self.known.get(word)
        if weight is None:
            inner = word.strip(OUTER_SIGNS)
            found, unmasked = self.lexicon.match(inner), False
            plain = inner.isalpha()
            if not found and (not plain or DRAWN_OUT.search(inner)):
                found = unmasked = self._unmasked(inner)
            weight = 0.0, 0.0
            if found:
                value = self.terms[found[0]] * EDIT_FACTOR ** found[1]
                sure = not found[1] or bool(unmasked) or disguised(inner, found[0])
                weight = (value, 0.0) if sure else (0.0, value)
            parts = [] if plain else plain_words(inner).decode().split()
            if len(parts) > 1:
                weight = max(weight, tuple(map(sum, zip(*map(self.weight, parts)))))
            if len(self.known) + len(self.harmless) > CACHED_WORDS:
                self.known.clear()
                self.harmless.clear()
            if any(weight):
                self.known[word] = weight
            else:
                self.harmless.add(word)
        return weight

    def _unmasked(self, word: str) -> tuple[str, int] | None:
        """The term behind a word with look-alike signs or drawn-out letters, as one edit."""
        short = DRAWN_OUT.sub(r"\1", word.translate(FIRST_LOOKALIKE))
        found = self.lexicon.match(short) if short != word else None
        return (found[0], 1) if found and not found[1] else None

    def of(self, text: str) -> tuple[float, float]:
        """Evidence in the whole text and per hundred words, as logs."""
        words = text.lower().split()
        total = 0.0
        unsure = set(words) - self.harmless  # most texts hold few words not met before
        if any([any(self.weight(word)) for word in unsure]):
            sure, doubtful = self._in_context(text)
            total = sure + min(doubtful, sure + LEAST_PROOF)
        return np.log1p(total), np.log1p(100 * total / max(len(words), 20))

    def _in_context(self, text: str) -> tuple[float, float]:
        """Sure and doubtful weight, less for terms that are quoted or mentioned.

        Quotation marks count within a line, so that a stray one has no far effect.
        """
        sure = doubtful = 0.0
        for line in text.translate(QUOTE_MARKS).split("\n"):
            parts = line.split('"')
            for i, part in enumerate(parts):
                words = part.lower().split()
                quoted = i % 2 == 1 and i < len(parts) - 1
                for at, word in enumerate(words):
                    weight = self.weight(word)
                    if any(weight):
                        near = plain_words(" ".join(words[max(0, at - CONTEXT_WORDS):at])
                                           ).decode().split()[-CONTEXT_WORDS:]
                        mentioned = quoted or not REPORTING.isdisjoint(near)
                        factor = QUOTED_FACTOR if mentioned else 1
                        sure += weight[0] * factor
                        doubtful += weight[1] * factor
        return sure, doubtful


def _terms_of(text: str) -> set[str]:
    words = {w for w in plain_words(text).decode().split() if len(w) >= min(STEM_LETTERS)}
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) >= n}


def learn_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Words and stems that are far more frequent in toxic texts, with log ratios as weights.

    Every text of the sample counts, copies and most near copies once, or their
    harmless words would look toxic too. A stem stays if several words share its
    texts; otherwise it is just the beginning of one word, and of harmless ones.
    A word stays unless such a stem covers it, and its longer forms count too. At
    most ``max_terms`` terms reach the driver.
    """
    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[label].update(_terms_of(text or ""))
        terms = list(seen[0] | seen[1])
        for i in range(0, len(terms), 100_000):
            part = terms[i:i + 100_000]
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(part, pa.string()),
                "clean": pa.array([seen[0][t] for t in part], pa.int64()),
                "toxic": pa.array([seen[1][t] for t in part], pa.int64())})

    @F.pandas_udf("bigint")
    def sketch(texts: pd.Series) -> pd.Series:
        """The lowest hash of a text's word n-grams, which near copies tend to share."""
        grams = (ngram_hashes([plain_words(t or "")], NGRAM_WORDS)[0] for t in texts)
        return pd.Series([int(g.min() >> np.uint64(1)) if len(g) else 0 for g in grams])

    texts = sample.groupBy(sketch("_text").alias("_key"), "_label").agg(
        F.min("_text").alias("_text")).select("_text", "_label")
    sizes = dict(texts.groupBy("_label").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return {}
    counted = texts.mapInArrow(count, "term string, clean bigint, toxic bigint")
    ratio = (F.col("toxic") + 0.5) / (sizes[1] + 1) / ((F.col("clean") + 0.5) / (sizes[0] + 1))
    found = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = found.withColumn("ratio", ratio).filter(
        (F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1]))
        & (F.col("ratio") >= LEAST_RATIO)).orderBy(F.desc("toxic"), "term").limit(max_terms).collect()
    texts_of = {r.term: r.toxic for r in found}
    weights = {r.term: float(np.log(r.ratio)) for r in found}

    words = [t for t in weights if not t.endswith("*")]
    single = {w[:n] + "*" for w in words for n in STEM_LETTERS
              if 2 * texts_of[w] >= texts_of.get(w[:n] + "*", 0)}
    stems = {t for t in weights if t.endswith("*")} - single

    def covered(term: str) -> bool:
        return any(term[:n] + "*" in stems for n in STEM_LETTERS if n < len(term.rstrip("*")))

    kept = {t: weights[t] for t in [*words, *stems] if not covered(t)}
    return kept | {f"{t}*": w for t, w in kept.items()
                   if len(t) >= WORD_LETTERS and not t.endswith("*")}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
                 ) -> ToxicityModel:
    """Learn terms and the curve from at most ``sample_rows`` labelled documents.

    Without labels of both kinds the model has no terms and scores everything low.
    """
    sample = labelled_texts(docs, labels, label_col, sample_rows, id_col, text_col)
    terms = learn_terms(sample)
    if not terms:
        return ToxicityModel()
    rows = np.array(_evidence(sample, terms, "_label", "_text").collect(), np.float64)
    return ToxicityModel(terms, _fit_curve(rows[:, 1:], rows[:, 0]))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, float, float]:
    """Logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return tuple(beta.tolist())


def _evidence(docs: DataFrame, terms: dict[str, float], id_col: str, text_col: str) -> DataFrame:
    def start():
        evidence = Evidence(terms)

        def work(texts: list[str]) -> list[pa.Array]:
            found = np.array([evidence.of(t) for t in texts]).reshape(-1, 2)
            return [pa.array(found[:, 0]), pa.array(found[:, 1])]
        return work
    return map_texts(docs, start, "total double, density double", id_col, text_col)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column: the probability of being toxic.

    Whole texts are read. NULL and empty texts get the score of a text without any term.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = Evidence(model.terms)
        for texts in batches:
            found = np.array([evidence.of(t or "") for t in texts]).reshape(-1, 2)
            yield pd.Series(model.score(found))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Id and ``score`` of every document. Repeated rows get equal scores; an empty
    table gives an empty result."""
    return docs.select(id_col, toxicity_score(F.col(text_col), model).alias("score"))
