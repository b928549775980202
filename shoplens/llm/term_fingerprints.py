"""I-Match fingerprints: hashes of a text's informative terms under several random lexicons.

Terms are numbered by hash into a fixed number of slots, so the document
frequencies of any corpus fit one small array. The lexicon keeps the slots
whose frequency lies in a band: neither in most texts nor in hardly any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textmap import chunks, mix, plain_words, word_hashes

SLOT_BITS = 20
PARTS = 256  # the frequency array travels in this many parts
TASKS_PER_SUM = 64  # tasks whose frequencies are added up first
LOW, HIGH = 0.001, 0.1  # band of document frequencies, as shares of all documents
LEXICONS = 32
LEAST_LEVEL = 5


def _distinct_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every distinct term, sorted by both."""
    hashes, counts = word_hashes([plain_words(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = np.unique(owner << SLOT_BITS | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def term_lexicon(docs: DataFrame, text_col: str = "text", low: float = LOW, high: float = HIGH
                 ) -> np.ndarray:
    """Which term slots occur in a share of all documents between ``low`` and ``high``.

    Every document counts. Each task adds up its documents first; the result is
    a fixed-size array of one flag per slot (1 MB).
    """
    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in chunks(texts):
                total += np.bincount(_distinct_terms(texts[a:b])[1], minlength=len(total))
        parts = [p.astype("<i8").tobytes() for p in np.split(total, PARTS)]
        near = TaskContext.get().partitionId() // TASKS_PER_SUM
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()),
                                          "near": pa.array([near] * PARTS, pa.int32()),
                                          "counts": pa.array(parts, pa.binary())})

    documents = docs.count()

    def add(table: pa.Table) -> np.ndarray:
        total = np.zeros((1 << SLOT_BITS) // PARTS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), "<i8")
        return total

    def add_near(table: pa.Table) -> pa.Table:
        return pa.table({"part": table.column("part")[:1],
                         "counts": pa.array([add(table).tobytes()], pa.binary())})

    def choose(table: pa.Table) -> pa.Table:
        total = add(table)
        flags = (total >= low * documents) & (total <= high * documents) & (total > 0)
        return pa.table({"part": table.column("part")[:1],
                         "flags": pa.array([np.packbits(flags).tobytes()], pa.binary())})

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(
        count, "part int, near int, counts binary")
    summed = counted.groupBy("part", "near").applyInArrow(add_near, "part int, counts binary")
    rows = summed.groupBy("part").applyInArrow(choose, "part int, flags binary").collect()
    lexicon = np.zeros((PARTS, (1 << SLOT_BITS) // PARTS), bool)
    for part, flags in rows:
        lexicon[part] = np.unpackbits(np.frombuffer(flags, np.uint8)).astype(bool)
    return lexicon.ravel()


def _lexicon_hashes(owner: np.ndarray, slots: np.ndarray, texts: int) -> list[str]:
    """Each text's first level and, from there on, the hashes of its terms per lexicon.

    Lexicon k at level n holds the terms whose random number ends, in its last
    n bits, in k. The first level follows the number of terms, so that a lexicon
    holds about one term of the text. Every further level halves the lexicons,
    and the last is the one before all are empty. Two texts of any size can thus
    be compared at the first level of the larger one. A level is written as 8 hex
    digits that mark the lexicons with terms, then 4 for each of them.
    """
    numbers = mix(slots.astype(np.uint64) + np.uint64(1))
    terms = np.bincount(owner, minlength=texts)
    levels = np.maximum(LEAST_LEVEL, np.ceil(np.log2(np.maximum(terms, 1)))).astype(np.int64)
    out = [[f"{level:02x}"] for level in levels.tolist()]
    for step in range(64 - int(levels.max(initial=0))):
        ends = numbers & ((np.uint64(1) << (levels[owner] + step).astype(np.uint64))
                          - np.uint64(1))
        used = ends < LEXICONS
        owner, numbers, ends = owner[used], numbers[used], ends[used]  # later lexicons are parts
        if not len(owner):
            break
        rows, row = np.unique(owner, return_inverse=True)
        cells = np.zeros((len(rows), LEXICONS), np.uint64)
        np.add.at(cells, (row, ends.astype(np.int64)), mix(numbers))
        filled = cells > 0
        marks = np.packbits(filled, axis=1)
        hashes = (cells[filled] % np.uint64(65536)).astype(">u2")
        stops = np.cumsum(filled.sum(axis=1))
        for i, mark, start, stop in zip(rows.tolist(), marks, [0, *stops[:-1]], stops):
            # A text without terms at one level has none at the next.
            out[i].append(mark.tobytes().hex() + hashes[start:stop].tobytes().hex())
    return ["".join(parts) for parts in out]


def _at_level(hashes: str, level: int) -> np.ndarray:
    """One number per lexicon of a level: its hash, or -1 if it holds no term."""
    cells = np.full(LEXICONS, -1)
    place = 2
    for _ in range(level - int(hashes[:2], 16)):
        place += 8 + 4 * int(hashes[place:place + 8] or "0", 16).bit_count()
    mark = bytes.fromhex(hashes[place:place + 8])
    if mark:
        filled = np.unpackbits(np.frombuffer(mark, np.uint8)).astype(bool)
        start = place + 8
        cells[filled] = np.frombuffer(bytes.fromhex(hashes[start:start + 4 * filled.sum()]), ">u2")
    return cells


def fingerprint_texts(texts: list[str], lexicon: np.ndarray) -> list[str]:
    """Fingerprints of some texts: hashes of their terms in the lexicon, then of all terms.

    Of a text with hardly any term in the lexicon the first part is left out. It
    can only be compared by all terms, and so can any other text with it.
    """
    owner, slots = _distinct_terms(texts)
    inside = lexicon[slots]
    few = 8 * np.bincount(owner[inside], minlength=len(texts)) < np.bincount(
        owner, minlength=len(texts))
    chosen = _lexicon_hashes(owner[inside], slots[inside], len(texts))
    return [("" if f else c) + "." + a
            for f, c, a in zip(few, chosen, _lexicon_hashes(owner, slots, len(texts)))]


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps text to result columns.

    Equal texts get equal fingerprints. NULL, empty and wordless texts get one
    without hashes. Repeated rows and an empty table need no special care.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(lexicon))

    @F.pandas_udf("string")
    def fingerprint(text: pd.Series) -> pd.Series:
        flags = np.unpackbits(shared.value).astype(bool)
        texts = [t or "" for t in text]
        return pd.Series([f for a, b in chunks(texts)
                          for f in fingerprint_texts(texts[a:b], flags)], dtype=object)

    return docs.withColumns({out: fingerprint(F.col(name)) for name, out in columns.items()})


def likeness_of(a: str, b: str) -> float:
    """Share of equal hashes among the lexicons that hold a term of either text.

    All terms count if either text has too few informative ones. The likeness of a
    text to ever longer ones that contain it falls with their size, but for a rise
    of a few hundredths where the longer one passes a power of two terms.
    """
    if a == b:
        return 1.0
    (chosen_a, all_a), (chosen_b, all_b) = a.split("."), b.split(".")
    a, b = (chosen_a, chosen_b) if chosen_a and chosen_b else (all_a, all_b)
    level = max(int(a[:2], 16), int(b[:2], 16))
    x, y = _at_level(a, level), _at_level(b, level)
    used = (x >= 0) | (y >= 0)
    return float((x == y)[used].mean()) if used.any() else 0.0


def likeness(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; NULL if either is NULL."""
    @F.pandas_udf("double")
    def compare(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y)
                          for x, y in zip(first, second)], dtype="float64")
    return compare(a, b)
