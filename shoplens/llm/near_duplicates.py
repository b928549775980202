"""Joining documents whose sets of word n-grams overlap strongly (Jaccard similarity).

1. Documents with the same words form a class; one document stands for it.
2. MinHash bands bring similar classes together. Each band value links its
   classes to one hub, never all pairs; linked classes form clusters.
3. A cluster's texts meet in blocks of bounded size. Within a pair of blocks,
   MinHash values are compared a few at a time, and a pair is dropped as soon
   as the posterior probability of reaching the threshold is negligible. The
   pairs left are checked on their exact n-gram sets. Tasks return a link count
   and one link per document, not the pairs.
"""

from __future__ import annotations

import hashlib
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, written
from .textmap import map_texts, mix, plain_words, window_hashes, word_hashes

NGRAM_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 20, 5  # misses 4 in 10,000 pairs of similarity 0.8, fewer above
HASHES_PER_STEP, STEPS = 16, 6
TOLERANCE = 1e-5  # posterior probability below which a pair is dropped
BLOCK_DOCS = 512
MULTIPLIERS = mix(np.arange(1, 129, dtype=np.uint64)) | np.uint64(1)


def ngram_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, and their number per text.

    A text with fewer words than ``size`` has one n-gram: all its words.
    """
    words, counts = word_hashes(texts)
    hashes, starts = window_hashes(words, counts, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.cumsum(counts)
    whole = [mix(np.bitwise_xor.reduce(mix(words[ends[i] - counts[i]:ends[i]]
                                           + np.arange(1, counts[i] + 1, dtype=np.uint64)),
                                       keepdims=True)) for i in short]
    owner = np.concatenate([np.searchsorted(ends, starts, side="right"), short])
    hashes = np.concatenate([hashes, *whole])
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.bincount(owner.astype(np.int64), minlength=len(texts))


def min_hashes(ngrams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values (32 bits) of each text that has n-grams."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), size), np.uint32)
    for i in range(size if len(starts) else 0):
        out[:, i] = np.minimum.reduceat(ngrams * MULTIPLIERS[i], starts) >> np.uint64(32)
    return out


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that leave a pair in the race.

    With a uniform prior, the similarity after m equal values follows
    Beta(m + 1, compared - m + 1).
    """
    grid = (np.arange(4000) + 0.5) / 4000
    for m in range(compared + 1):
        log_density = (lgamma(compared + 2) - lgamma(m + 1) - lgamma(compared - m + 1)
                       + m * np.log(grid) + (compared - m) * np.log1p(-grid))
        if np.exp(log_density[grid >= threshold]).sum() / 4000 >= tolerance:
            return m
    return compared


def similar_pairs(sets: list[np.ndarray], left: int, threshold: float, tolerance: float
                  ) -> np.ndarray:
    """Matrix of similar pairs between the first ``left`` n-gram sets and the others.

    With ``left`` equal to the number of sets, pairs within them are meant.
    """
    sizes = np.array([len(s) for s in sets])
    signatures = min_hashes(np.concatenate(sets), sizes, HASHES_PER_STEP * STEPS)
    inside = left == len(sets)
    right = slice(0, None) if inside else slice(left, None)
    alive = np.ones((left, len(signatures[right])), bool)
    if inside:
        np.fill_diagonal(alive, False)
    same = np.zeros(alive.shape, np.int16)
    for step in range(STEPS):
        a, b = np.nonzero(alive)
        part = slice(step * HASHES_PER_STEP, (step + 1) * HASHES_PER_STEP)
        for i in range(0, len(a), 100_000):
            x, y = a[i:i + 100_000], b[i:i + 100_000]
            same[x, y] += (signatures[:left, part][x] == signatures[right, part][y]).sum(
                axis=1, dtype=np.int16)
        alive &= same >= least_matches((step + 1) * HASHES_PER_STEP, threshold, tolerance)
    return alive & _exactly_similar(sets, sizes, left, right, alive, threshold)


def local_roots(near: np.ndarray, size: int) -> np.ndarray:
    """For ``size`` rows, one row of each row's component under the matrix of similar pairs.

    A square matrix links the rows to each other, another one the first rows to the rest.
    """
    labels = np.arange(size)
    left, right = labels[:len(near)], labels[size - near.shape[1]:]  # views of ``labels``
    while True:
        before = labels.copy()
        np.minimum(left, np.where(near, right, size).min(axis=1), out=left)
        np.minimum(right, np.where(near, left[:, None], size).min(axis=0), out=right)
        if (labels == before).all():
            return labels


def _exactly_similar(sets, sizes, left, right, alive, threshold) -> np.ndarray:
    """Exact similarity of the pairs still alive, from products of membership matrices."""
    shared = np.zeros(alive.shape, np.float32)
    rows = np.flatnonzero(alive.any(axis=1))
    columns = np.flatnonzero(alive.any(axis=0))
    if len(rows):
        offset = right.start
        used = np.union1d(rows, columns + offset)
        values, code, uses = np.unique(np.concatenate([sets[i] for i in used]),
                                       return_inverse=True, return_counts=True)
        owner = np.repeat(used, sizes[used])
        common = uses[code] > 1  # an n-gram of one text adds to no intersection
        column = np.cumsum(uses > 1)[code[common]] - 1
        owner = owner[common]
        for start in range(0, int((uses > 1).sum()), 4096):
            part = (column >= start) & (column < start + 4096)
            member = np.zeros((len(sets), 4096), np.float32)
            member[owner[part], column[part] - start] = 1
            shared[np.ix_(rows, columns)] += member[rows] @ member[columns + offset].T
    union = sizes[:left, None] + sizes[right][None, :] - shared
    return shared >= threshold * union - 1e-6


def _classes(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per document: a digest of its words (NULL without words) and its band values."""
    def start():
        def work(texts: list[str]) -> list[pa.Array]:
            plain = [plain_words(t) for t in texts]
            ngrams, counts = ngram_hashes(plain, size)
            signatures = min_hashes(ngrams, counts, BANDS * BAND_ROWS).astype(np.uint64)
            bands = np.zeros((len(signatures), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands ^ signatures[:, row::BAND_ROWS])
            bands ^= np.arange(BANDS, dtype=np.uint64) * MULTIPLIERS[0]
            limits = pa.array(np.append(0, np.cumsum((counts > 0) * BANDS)), pa.int32())
            digests = [hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() if n else None
                       for t, n in zip(plain, counts)]
            return [pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(limits, pa.array(bands.view(np.int64).ravel()))]
        return work
    return map_texts(docs, start, "words binary, bands array<bigint>", id_col, text_col)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = THRESHOLD, ngram: int = NGRAM_WORDS) -> DataFrame:
    """Documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: id, ``class_id`` (smallest id with the same
    words), ``n_links`` (other classes that are similar to this one) and
    ``group_id`` (smallest id among all documents joined by links). Words are
    compared without case and ASCII punctuation.

    Texts with fewer words than ``ngram`` are similar only to texts with the
    same words. NULL, empty and wordless texts stand alone. Repeated rows give
    one row each, in the same class; rows without an id are returned with NULL
    ids. An empty table gives an empty result.
    """
    key = F.col(id_col)
    signed = written(_classes(docs, id_col, text_col, ngram), "signatures")
    classes = signed.filter("words IS NOT NULL").groupBy("words").agg(F.min(key).alias("class_id"))
    heads = signed.filter("words IS NOT NULL").join(
        classes.select(F.col("class_id").alias(id_col)), id_col, "left_semi")
    values = heads.select(key.alias("a"), F.explode("bands").alias("band")).distinct()
    hubs = values.groupBy("band").agg(F.min("a").alias("b"), F.count("a").alias("n"))
    edges = values.join(hubs.filter("n > 1"), "band").filter("a <> b").select("a", "b")
    clusters = written(connected_components(edges), "clusters")

    sizes = clusters.groupBy("root").agg(F.ceil(F.count("node") / BLOCK_DOCS).alias("blocks"))
    members = clusters.join(sizes, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    texts = docs.select(key.alias("node"), F.col(text_col).cast("string").alias("text"))
    # Texts always move to their clusters in a shuffle: the members grow with the corpus.
    placed = texts.join(members.hint("shuffle_merge"), "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("node", "text", "root", "block",
                           F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        table = table.sort_by([("block", "ascending"), ("node", "ascending")])
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(np.sort(first)))  # repeated rows count once
        nodes = table.column("node").to_numpy()
        ngrams, counts = ngram_hashes([plain_words(t) for t in table.column("text").to_pylist()],
                                      ngram)
        sets = [np.unique(s) for s in np.split(ngrams, np.cumsum(counts)[:-1])]
        left = len(sets) if low == high else int((table.column("block").to_numpy() == low).sum())
        if low != high and left in (0, len(sets)):
            return _links(nodes[:0], nodes[:0], nodes[:0])
        near = similar_pairs(sets, left, threshold, TOLERANCE)
        counts = near.sum(axis=1)
        if low != high:
            counts = np.concatenate([counts, near.sum(axis=0)])
        return _links(nodes, counts, nodes[local_roots(near, len(nodes))])

    found = placed.groupBy("root", "low", "high").applyInArrow(
        compare, "node bigint, links bigint, peer bigint")
    return _grouped(signed, classes, written(found, "near"), id_col)


def _links(nodes, links, peers) -> pa.Table:
    some = links > 0
    return pa.table({"node": pa.array(nodes[some], pa.int64()),
                     "links": pa.array(links[some], pa.int64()),
                     "peer": pa.array(peers[some], pa.int64())})


def _grouped(signed: DataFrame, classes: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    """Bring link counts and groups back to all documents."""
    counts = found.groupBy(F.col("node").alias("class_id")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "node", "peer").select(
        F.col("node").alias("class_id"), F.col("root").alias("group_id"))
    linked = classes.join(counts, "class_id", "left").join(groups, "class_id", "left")
    return signed.select(id_col, "words").join(linked, "words", "left").select(
        id_col, F.coalesce("class_id", id_col).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group_id", "class_id", id_col).alias("group_id"))
