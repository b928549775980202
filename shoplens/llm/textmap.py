"""Running a vectorised text function over a documents table, and hashing text in bulk.

Texts are handled in chunks of bounded size, so memory does not depend on how
many rows an Arrow batch holds. Hashes are polynomial prefix sums modulo 2**64:
the hash of any slice comes from two positions of one cumulative sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 400_000
BASE = 0x9E3779B97F4A7C15 | 1


def chunks(texts: list, limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, fn: Callable[[], Callable[[list[str]], list[pa.Array]]],
              schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and what ``fn()(texts)`` returns for it.

    ``fn`` is called once per task and returns the function that maps a list of
    texts to one Arrow array per result column. NULL texts arrive as empty
    strings. Only the id and text columns are read, so other columns of
    ``docs`` never clash with the result's names.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        work = fn()
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), *work(texts[a:b])], names=names)

    wanted = f"`{id_col}` {id_type}, {schema}"
    plan = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    names = [id_col, *(part.split()[0] for part in _fields(schema))]
    return plan.mapInArrow(run, wanted)


def _fields(schema: str) -> list[str]:
    """Split a DDL string at its top-level commas."""
    out, depth, start = [], 0, 0
    for i, c in enumerate(schema):
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth:
            out.append(schema[start:i])
            start = i + 1
    return [*out, schema[start:]]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every slice ``values[start:end]``, equal for equal slices."""
    size = 1 << max(16, int(len(values) + 1).bit_length())
    powers, inverses = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts]
               + (ends - starts).astype(np.uint64))


WORD_SPACE = np.zeros(256, bool)
WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
PLAIN = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def plain_words(text: str) -> bytes:
    """Lower-cased text with ASCII punctuation as blanks, so that words compare alike."""
    return text.lower().encode().translate(PLAIN)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all blank-separated words, and the number of words of each text."""
    joined = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = WORD_SPACE[joined]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = slice_hashes(BYTE_VALUES[joined], starts, ends)
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, limits))


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every ``size`` consecutive words within one text.

    Returns the hashes and the position of each window's first word in ``words``.
    """
    ends = np.cumsum(counts)
    last = np.repeat(ends, counts)
    starts = np.flatnonzero(np.arange(len(words)) + size <= last)
    return slice_hashes(words, starts, starts + size), starts
