"""Removing passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash. Documents form groups
by ascending id, so "an earlier document" is one of an earlier group or an
earlier one of the same group. Each group sends each of its distinct hashes
once, packed by hash range; a range finds the hashes that an earlier group also
sent and returns them. However common a passage is, a group handles it once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textmap import chunks, window_hashes, word_hashes

WINDOW_WORDS = 13
DOCS_PER_GROUP = 1000


def _with_group(docs: DataFrame, id_col: str, text_col: str, groups: int) -> DataFrame:
    """Id, text and the number of a group of documents, ascending with the id."""
    shares = [i / groups for i in range(1, groups)]
    limits = docs.approxQuantile(id_col, shares, 0.25 / groups) if shares else []
    edges = np.unique(np.array(limits, np.float64).astype(np.int64))

    @F.pandas_udf("int")
    def group_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(np.int64), side="right"))

    rows = docs.select(F.col(id_col).cast("long").alias("_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    known = rows.filter(F.col("_id").isNotNull())
    return known.withColumn("_group", group_of("_id"))


def _windows(table: pa.Table, size: int):
    """Per chunk of a group's texts: row range, words per text, window hashes and starts."""
    texts = [t.encode() for t in table.column("_text").to_pylist()]
    for a, b in chunks(texts):
        words, counts = word_hashes(texts[a:b])
        hashes, starts = window_hashes(words, counts, size)
        yield a, texts[a:b], counts, hashes, starts


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as steps, highest bytes first, which compress well."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS,
                             docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Returns per document: id, ``n_words``, ``n_removed``, ``removed`` (maximal
    intervals as first and last word numbers, from 0) and ``kept_text``, the
    kept words joined by one blank. Words are runs without ASCII blanks.
    Windows are judged on the input, not on what is left, and a passage
    repeated only inside one document stays. A group's texts must fit in one
    task. Groups exchange a row per group and hash range that meet, never more
    than there are distinct windows; a larger ``docs_per_group`` makes them fewer.

    NULL and empty texts have no words; rows without an id are left out; rows
    that repeat an id are judged alike, against smaller ids only; an empty
    table gives an empty result. Ids must be whole numbers. Windows are
    compared by 64-bit hashes, so with n windows about n*n / 2**65 pairs of
    different windows count as equal.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    grouped = _with_group(docs, id_col, text_col, groups)
    span = min((1 << 64) // groups + 1, (1 << 64) - 1)

    def send(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        found = [np.unique(hashes) for *_, hashes, _ in _windows(table, window)]
        hashes = np.unique(np.concatenate(found))
        ranges, first = np.unique(hashes // np.uint64(span), return_index=True)
        parts = [_pack(part) for part in np.split(hashes, first[1:])] if len(hashes) else []
        return pa.table({"_range": pa.array(ranges.astype(np.int32)),
                         "_from": pa.array([group] * len(parts), pa.int32()),
                         "_hashes": pa.array(parts, pa.binary())})

    def find(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("_from").to_numpy())
        sent = [_unpack(h) for h in table.column("_hashes").take(pa.array(order)).to_pylist()]
        hashes = np.concatenate(sent)
        by_hash = np.argsort(hashes, kind="stable")  # groups stay ascending
        later = np.zeros(len(hashes), bool)
        later[by_hash[1:]] = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
        cuts = np.cumsum([len(h) for h in sent])[:-1]
        found = [h[again] for h, again in zip(sent, np.split(later, cuts))]
        return pa.table({"_group": table.column("_from").take(pa.array(order)),
                         "_hashes": pa.array(map(_pack, found), pa.binary())}
                        ).filter(pa.array([len(h) > 0 for h in found]))

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        table = table.sort_by("_id")
        ids = table.column("_id").to_numpy()
        repeated = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(
            _unpack, earlier.column("_hashes").to_pylist())]))
        owners = [np.repeat(ids[a:a + len(texts)], _windows_of(counts, window))
                  for a, texts, counts, _, _ in _windows(table, window)]
        hashes = np.concatenate([h for *_, h, _ in _windows(table, window)])
        owners = np.concatenate(owners)
        distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
        drop = (np.isin(distinct, repeated)[code] | (owners > owners[first][code]))
        n_words, n_removed, intervals, kept, at = [], [], [], [], 0
        for _, texts, counts, found, starts in _windows(table, window):
            hit = starts[drop[at:at + len(found)]]
            at += len(found)
            cover = np.zeros(counts.sum() + 1, np.int64)
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            for text, flags in zip(texts, np.split(gone, np.cumsum(counts)[:-1])):
                words = text.split()
                edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
                n_words.append(len(words))
                n_removed.append(int(flags.sum()))
                intervals.append([{"first": a, "last": b - 1}
                                  for a, b in zip(edges[::2], edges[1::2])])
                keep = [0, *edges, len(words)]
                kept.append(b" ".join(w for a, b in zip(keep[::2], keep[1::2])
                                      for w in words[a:b]).decode())
        return pa.table({id_col: pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "removed": pa.array(intervals, removed_type),
                         "kept_text": pa.array(kept, pa.string())})

    removed_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    sent = grouped.groupBy("_group").applyInArrow(
        send, "_range int, _from int, _hashes binary")
    earlier = sent.groupBy("_range").applyInArrow(find, "_group int, _hashes binary")
    return grouped.groupBy("_group").cogroup(earlier.groupBy("_group")).applyInArrow(
        remove, f"`{id_col}` bigint, n_words bigint, n_removed bigint, "
                "removed array<struct<first: int, last: int>>, kept_text string")


def _windows_of(counts: np.ndarray, size: int) -> np.ndarray:
    """Windows in each text, from its number of words."""
    return np.maximum(counts - size + 1, 0)
