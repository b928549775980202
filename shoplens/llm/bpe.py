"""Byte-level BPE encoding and decoding of documents from a rank file.

Pieces are found by array operations (see ``pretokens``); each distinct piece
is merged once, lowest rank first, and its ids are cached. Every token keeps its
offset in the text, and decoding puts each token's bytes at its offset, so any
run of tokens can be traced to its bytes and decoded on its own.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merging import Merges, PieceCache
from .textmap import map_texts
from .token_counts import distinct_pieces, sum_by_text


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, one base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in f if line.strip())}


class Vocabulary:
    """The bytes of all tokens, one after the other."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(tokens, default=-1) + 1, np.int64)
        self.lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), np.uint8)

    def offsets(self, ids: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Where each token starts in its text, in bytes."""
        begin = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        first = np.append(begin, 0)[np.cumsum(per_text) - per_text]
        return begin - np.repeat(first, per_text)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, per_text: np.ndarray) -> pa.Array:
        """The bytes of each text from its tokens and their offsets.

        The tokens of a text follow one another; the first may have any offset.
        """
        length = self.lengths[ids]
        sizes = sum_by_text(length, per_text)
        begin = np.cumsum(sizes) - sizes
        first = np.append(offsets, 0)[np.cumsum(per_text) - per_text]
        place = offsets + np.repeat(begin - first, per_text)
        data = self.bytes[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - place, length)]
        limits = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes),
                                     [None, pa.py_buffer(limits), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Ids of every text: id, ``ids`` and, if asked for, ``offsets`` and ``decoded``.

    ``offsets`` holds the UTF-8 byte position at which each token starts.
    ``decoded`` holds the bytes that ids and offsets stand for, as a check or for
    later steps; it comes from the same task, so it costs no second pass.
    Special tokens are never produced. NULL and empty texts give empty lists;
    repeated rows are encoded each; an empty table gives an empty result.
    """
    ranks = read_ranks(ranks_file)
    shared = docs.sparkSession.sparkContext.broadcast((Merges.from_ranks(ranks), Vocabulary(ranks)))

    def start():
        merges, vocabulary = shared.value
        cache = PieceCache(merges)

        def work(texts: list[str]) -> list[pa.Array]:
            codes, hashes, strings, per_text = distinct_pieces(texts)
            found = cache.find(hashes, strings)[codes]
            each = cache.sizes[found]
            first = (np.cumsum(cache.sizes) - cache.sizes)[found]
            ids = cache.ids[np.arange(each.sum())
                            + np.repeat(first - (np.cumsum(each) - each), each)]
            per_text = sum_by_text(each, per_text)
            limits = pa.array(np.append(0, np.cumsum(per_text)), pa.int32())
            out = [pa.ListArray.from_arrays(limits, pa.array(ids))]
            begin = vocabulary.offsets(ids, per_text) if offsets or decoded else None
            if offsets:
                out.append(pa.ListArray.from_arrays(limits, pa.array(begin)))
            if decoded:
                out.append(vocabulary.decode(ids, begin, per_text))
            return out
        return work

    schema = "ids array<int>" + ", offsets array<bigint>" * offsets + ", decoded binary" * decoded
    return map_texts(docs, start, schema, id_col, text_col)


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids",
           out_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for. An empty or NULL list gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(ranks_file)))

    @F.pandas_udf("binary")
    def to_bytes(rows: pd.Series) -> pd.Series:
        lists = [np.zeros(0, np.int64) if ids is None else ids for ids in rows]
        ids, sizes = np.concatenate(lists).astype(np.int64), np.array([len(x) for x in lists])
        vocabulary = shared.value
        return pd.Series(vocabulary.decode(ids, vocabulary.offsets(ids, sizes), sizes).to_pylist(),
                         dtype=object)

    return encoded.withColumn(out_col, to_bytes(F.col(ids_col)))
