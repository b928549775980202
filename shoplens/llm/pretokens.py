"""Vectorised pre-tokenisation for byte-level BPE vocabularies.

Splits texts exactly as this pattern would, without running it::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point gets a class. A class is a transition function over eight
states; composing neighbouring functions is associative, so the state at every
position comes from a prefix scan of array operations. A table over the
previous state and the class then tells where a piece starts.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

LETTER, NUMBER, OTHER, SPACE, BLANK, CUT2, CUT3, END = range(8)
# States: inside letters, numbers or other signs; after a space that may join the
# next piece; after another blank; one or two letters left of a contraction; fresh.
IN_L, IN_N, IN_O, AFTER_SPACE, AFTER_BLANK, LEFT1, LEFT2, FRESH = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SENTINEL = 0x110000


@cache
def class_table() -> np.ndarray:
    """Class of every code point; one more entry marks the end of a text."""
    first = [unicodedata.category(chr(c))[0] for c in range(SENTINEL)]
    table = np.full(SENTINEL + 1, OTHER, np.uint8)
    kinds = np.array(first)
    table[:SENTINEL][kinds == "L"] = LETTER
    table[:SENTINEL][kinds == "N"] = NUMBER
    table[WHITE_SPACE] = BLANK
    table[0x20] = SPACE
    table[SENTINEL] = END
    return table


def _generators() -> list[tuple[int, ...]]:
    """For each class, the next state from each state."""
    letter = [IN_L] * 8
    letter[LEFT2], letter[LEFT1] = LEFT1, FRESH
    cuts = []
    for left in (LEFT1, LEFT2):
        cut = [left] * 8
        cut[IN_O] = cut[AFTER_SPACE] = IN_O  # the sign belongs to the piece before it
        cuts.append(tuple(cut))
    return [tuple(letter), (IN_N,) * 8, (IN_O,) * 8, (AFTER_SPACE,) * 8,
            (AFTER_BLANK,) * 8, *cuts, (FRESH,) * 8]


@cache
def transition_monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the transition functions.

    Returns the composition table (first function, then second), whether each
    function is constant, and its value from the fresh state.
    """
    functions = _generators()
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in functions[:8]:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(functions)
                functions.append(h)
    table = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions],
                     np.uint8)
    return (table, np.array([len(set(f)) == 1 for f in functions]),
            np.array([f[FRESH] for f in functions], np.uint8))


def _starts_table() -> np.ndarray:
    """[class, state before]: whether a piece starts here, blanks after blanks aside."""
    starts = np.ones((8, 8), bool)
    starts[LETTER, [IN_L, AFTER_SPACE, LEFT1, LEFT2]] = False
    starts[NUMBER, [IN_N, AFTER_SPACE]] = False
    for sign in (OTHER, CUT2, CUT3):
        starts[sign, [IN_O, AFTER_SPACE]] = False
    return starts


STARTS = _starts_table()


def code_points(texts: list[str]) -> np.ndarray:
    """All texts' code points, each text followed by the end mark."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32).copy()
    points[np.cumsum([len(t) + 1 for t in texts]) - 1] = SENTINEL
    return points


def _classes(points: np.ndarray) -> np.ndarray:
    classes = class_table()[points]
    at = np.flatnonzero(points == 0x27)
    at = at[at + 2 < len(points)]  # the end mark is never part of a contraction
    one, two = points[at + 1], points[at + 2]
    classes[at[np.isin(one, [ord(c) for c in "stmd"])]] = CUT2
    pair = one.astype(np.uint64) << np.uint64(32) | two
    classes[at[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = CUT3
    return classes


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Positions in ``points`` at which a piece or an end mark starts."""
    classes = _classes_with_tail(points)
    table, constant, from_fresh = transition_monoid()
    scanned, shift = classes.copy(), 1
    while shift < len(scanned) and not constant[scanned[shift:]].all():
        scanned[shift:] = table[scanned[:-shift], scanned[shift:]]
        shift *= 2
    before = np.empty_like(scanned)
    before[:1] = FRESH
    before[1:] = from_fresh[scanned[:-1]]
    starts = STARTS[classes, before]
    blank = (classes == SPACE) | (classes == BLANK)
    later = blank & ((before == AFTER_SPACE) | (before == AFTER_BLANK))
    ends_run = np.zeros(len(classes), bool)
    ends_run[:-1] = ~blank[1:] & (classes[1:] != END)
    starts[later] = ends_run[later]
    return np.flatnonzero(starts)


def _classes_with_tail(points: np.ndarray) -> np.ndarray:
    """Classes, with a short text's last contraction (``'s`` and the end mark) seen too."""
    return _classes(np.append(points, np.uint32(SENTINEL)))[:-1]
