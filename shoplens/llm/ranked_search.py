"""Ranked lexical search: the best documents for each of many query texts.

Documents are indexed in blocks. For every query term a block holds a posting
list with the term's impact on each document's score, and a sparse table that
gives the largest impact in any stretch of the list. The sum of these maxima
bounds the scores of an interval of documents. The search opens the intervals
with the highest bounds first, splits them at the document of largest impact,
and drops those that cannot reach the best ``k``; short ones are scored whole.

Texts are read once for a batch of queries. The statistics of all documents
come from the index, and a task returns ``k`` documents a query, not its scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..operators.components import written
from .terms import LETTERS_AND_DIGITS, terms_of

QUERIES_PER_BATCH = 2_000
BLOCK_DOCS, BLOCK_TERMS = 8_192, 4_000_000
SHORT = 512  # documents of an interval that is scored whole
OPENED = 16  # intervals opened at a time
INDEX = ("ids array<bigint>, sizes array<bigint>, terms array<int>, lengths array<bigint>, "
         "docs array<int>, counts array<bigint>")


def index_blocks(batches: Iterable[pa.RecordBatch], numbers: dict[bytes, int],
                 block_docs: int = BLOCK_DOCS) -> Iterator[pa.RecordBatch]:
    """One row per block of documents (id, text): document sizes and posting lists.

    ``terms`` holds the numbers of the query terms that occur, in ascending
    order, and ``lengths`` the length of each posting list; ``docs`` and
    ``counts`` hold the lists one after the other.
    """
    def block() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        terms, lengths = np.unique(keys // block_docs, return_counts=True)
        columns = (ids, sizes, terms, lengths, keys % block_docs, counts)
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
        names = [part.split()[0] for part in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array([c], pa.list_(t)) for c, t in zip(columns, types)], names=names)

    ids, sizes, found, held = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            terms = terms_of(text.as_py(), LETTERS_AND_DIGITS)
            codes = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
            found.append(codes[codes >= 0] * block_docs + len(ids))
            ids.append(doc)
            sizes.append(len(terms))
            held += len(terms)
            if len(ids) == block_docs or held > BLOCK_TERMS:
                yield block()
                ids, sizes, found, held = [], [], [], 0
    if ids:
        yield block()


class ImpactLists:
    """Posting lists of one block with the position of the largest impact in any stretch."""

    def __init__(self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int):
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.docs, self.impacts, self.size = docs, impacts, size
        self.keys = np.repeat(np.arange(len(lengths)), lengths) * (size + 1) + docs
        self.table = [np.arange(len(docs), dtype=np.int32)]
        while 2 << len(self.table) - 1 <= max(lengths, default=0):
            half, last = 1 << len(self.table) - 1, self.table[-1]
            a, b = last[:-half], last[half:]
            self.table.append(np.where(impacts[a] >= impacts[b], a, b))

    def position(self, lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """[list, document]: where each list reaches each document."""
        return np.searchsorted(self.keys, lists[:, None] * (self.size + 1) + docs)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and value of the largest impact between each start and end; 0 if none."""
        where, value = np.zeros(start.shape, np.int64), np.zeros(start.shape, np.int64)
        levels = np.frexp(np.maximum(end - start, 0))[1] - 1
        for level in range(levels.max(initial=-1) + 1):
            of = levels == level
            a = self.table[level][start[of]]
            b = self.table[level][end[of] - (1 << level)]
            where[of] = np.where(self.impacts[a] >= self.impacts[b], a, b)
            value[of] = self.impacts[where[of]]
        return where, value

    def scores(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Score of every document of the block from the given stretches of lists."""
        size = (end - start).ravel()
        at = np.arange(size.sum()) + np.repeat(start.ravel() - (np.cumsum(size) - size), size)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.docs[at], self.impacts[at])
        return total


def best_documents(lists: ImpactLists, ids: np.ndarray, terms: np.ndarray, k: int,
                   best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of ``best`` and a block's documents.

    ``terms`` are the query's posting lists. Equal scores go by ascending id,
    so an interval stays as long as its bound equals the lowest score kept.
    """
    low, high = np.array([0]), np.array([lists.size])
    start, end = lists.starts[terms][:, None], lists.ends[terms][:, None]
    where, value = lists.largest(start, end)
    while len(low):
        bound = value.sum(axis=0)
        least = max(1, best[0][-1] if len(best[0]) == k else 0)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] >= least]
        now, later = order[:OPENED], order[OPENED:]
        short = high[now] - low[now] <= SHORT
        whole, split = now[short], now[~short]
        if len(whole):
            scores = lists.scores(start[:, whole], end[:, whole])
            found = np.flatnonzero(scores >= least)
            scores, found = (np.concatenate(x) for x in zip(best, (scores[found], ids[found])))
            top = np.lexsort((found, -scores))[:k]
            best = scores[top], found[top]
        # The document of largest impact becomes an interval of its own.
        widest = value[:, split].argmax(axis=0)
        middle = lists.docs[where[widest, split]].astype(np.int64)
        at, after = (lists.position(terms, middle + i) for i in (0, 1))
        new_start = np.hstack([start[:, split], at, after])
        new_end = np.hstack([at, after, end[:, split]])
        new_where, new_value = lists.largest(new_start, new_end)
        low = np.concatenate([low[later], low[split], middle, middle + 1])
        high = np.concatenate([high[later], middle, middle + 1, high[split]])
        start, end = np.hstack([start[:, later], new_start]), np.hstack([end[:, later], new_end])
        where = np.hstack([where[:, later], new_where])
        value = np.hstack([value[:, later], new_value])
    return best


def _searched(index: DataFrame, queries: list[np.ndarray], names: pa.Array, documents: int,
              terms: int, holding: dict[int, int], k: int, schema: str) -> DataFrame:
    """The best ``k`` documents of each query in each task."""
    weights = np.zeros(max(holding, default=0) + 1, np.int64)
    for term, df in holding.items():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    shared = index.sparkSession.sparkContext.broadcast((queries, names, weights))

    def search(batches):
        queries, names, weights = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, found, lengths, docs, counts = (
                    c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                length = 50 + 50 * sizes * documents // max(terms, 1)
                impacts = np.repeat(weights[found], lengths) * (
                    1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
                lists = ImpactLists(lengths, docs, impacts, len(ids))
                for i, wanted in enumerate(queries):
                    here = np.flatnonzero(np.isin(found, wanted, assume_unique=True))
                    if len(here):
                        best[i] = best_documents(lists, ids, here, k, best[i])
        each = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(np.repeat(np.arange(len(best)), each))),
             *(pa.array(np.concatenate([none, *x]), pa.int64())
               for x in ([ids for _, ids in best], [scores for scores, _ in best]))],
            names=["item", "doc", "score"])

    return index.mapInArrow(search, schema)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id",
                     text_col: str = "text", query_id: str = "item_id", query_text: str = "text",
                     batch: int = QUERIES_PER_BATCH) -> DataFrame:
    """The ``k`` best documents for each query: query id, ``rank``, document id and ``score``.

    Terms are runs of letters and digits, with A-Z in lower case. A term counts
    by its rarity among all documents and by its number in the document,
    weighed against the document's length; all sums are whole numbers. Equal
    scores go by ascending document id. Documents without any query term are
    never returned, so a query can have fewer than ``k`` rows.

    Queries are handled in batches of bounded size; each batch reads the
    documents once. NULL and empty texts have no terms. A query row that is
    repeated counts once; repeated documents are ranked each; document ids must
    be whole numbers. Empty tables give an empty result.
    """
    kind = queries.schema[query_id].dataType
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    rows = queries.select(query_id, F.col(query_text).cast("string")).distinct().toLocalIterator()
    schema, results = f"item {kind.simpleString()}, doc bigint, score bigint", []
    while block := list(islice(rows, batch)):
        numbers: dict[bytes, int] = {}
        wanted = [np.array(sorted({numbers.setdefault(t, len(numbers))
                                   for t in terms_of(text, LETTERS_AND_DIGITS)}), np.int64)
                  for _, text in block]
        index = written(_indexed(texts, numbers), "posting-lists")
        documents, terms = index.agg(
            F.sum(F.size(F.filter("sizes", lambda n: n > 0))),
            F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
        holding = index.select(F.explode(F.arrays_zip("terms", "lengths")).alias("list")).groupBy(
            "list.terms").agg(F.sum("list.lengths")).collect()
        names = pa.array([name for name, _ in block], to_arrow_type(kind))
        results.append(_searched(index, wanted, names, documents or 0, terms or 0, dict(holding),
                                 k, schema))
    if not results:
        results = [docs.sparkSession.createDataFrame([], schema)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def _indexed(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(numbers)
    return texts.mapInArrow(lambda batches: index_blocks(batches, shared.value), INDEX)
