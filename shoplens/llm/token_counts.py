"""Token counts of documents for a byte-level BPE tokenizer, without building ids.

Texts are split into pre-tokens by array operations. Pieces are counted once
per distinct pre-token, joined back to every document's pre-tokens through
their codes, and summed. No id is ever produced for a whole text, and no row
leaves its task, so there is no shuffle.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from . import pretokens
from .merging import Merges, PieceCache
from .textmap import map_texts, mix, slice_hashes

# Byte-level vocabularies write these bytes as themselves and the others, in
# order, as the characters from U+0100.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def distinct_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Codes of all pieces in order, the distinct pieces' hashes and strings, and
    the number of pieces of each text."""
    points = pretokens.code_points(texts)
    starts = pretokens.piece_starts(points)
    ends = np.append(starts[1:], len(points))
    marks = points[starts] == pretokens.SENTINEL
    per_text = np.diff(np.flatnonzero(marks), prepend=-1) - 1
    starts, ends = starts[~marks], ends[~marks]
    hashes = slice_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)
    codes, distinct = pd.factorize(hashes)
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    joined = "\n".join(texts)
    strings = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return codes, distinct, strings, per_text


def sum_by_text(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive groups of the given sizes (0 for empty groups)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(per_text)
    return total[ends] - total[ends - per_text]


def special_pattern(definition: dict) -> re.Pattern | None:
    """Pattern of the strings that the tokenizer reads as one token wherever they stand."""
    added = definition.get("added_tokens") or []
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("added tokens that take in their surroundings are not supported")
    words = sorted((t["content"] for t in added), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, words))) if words else None


def merges_of(definition: dict) -> Merges:
    """The merge rules of a byte-level tokenizer definition."""
    before, model = definition.get("pre_tokenizer") or {}, definition["model"]
    if (before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or definition.get("normalizer") or model.get("type") != "BPE"):
        raise ValueError("only byte-level BPE tokenizers without normalisation are supported")
    ids = model["vocab"]
    others = (b for b in range(256) if b not in PLAIN_BYTES)
    signs = {b: chr(b) for b in PLAIN_BYTES} | {b: chr(0x100 + i) for i, b in enumerate(others)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Merges.build([ids[signs[b]] for b in range(256)],
                        [(ids[a], ids[b], i, ids[a + b]) for i, (a, b) in enumerate(pairs)])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text: id, ``n_bytes``, ``n_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with byte-level
    pre-tokenisation; it is read once on the driver. Special strings inside a
    text count as one token each, as the tokenizer treats them by default.
    NULL and empty texts have 0 bytes and 0 tokens; repeated rows are counted
    each; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = json.load(f)
    special = special_pattern(definition)
    shared = docs.sparkSession.sparkContext.broadcast(merges_of(definition))

    def start():
        cache = PieceCache(shared.value)

        def work(texts: list[str]) -> list[pa.Array]:
            parts = [special.split(t) if special else [t] for t in texts]
            extra = np.fromiter(map(len, parts), np.int64, len(parts)) - 1
            codes, hashes, strings, per_part = distinct_pieces([p for ps in parts for p in ps])
            found = cache.find(hashes, strings)[codes]
            tokens = sum_by_text(sum_by_text(cache.sizes[found], per_part), extra + 1) + extra
            return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens)]
        return work

    return map_texts(docs, start, "n_bytes bigint, n_tokens bigint", id_col, text_col)
