"""Byte-pair merging of many pieces at once with array operations."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

NONE = np.iinfo(np.int64).max
LONG_PIECE = 64  # longer pieces are merged one at a time with a heap


@dataclass(frozen=True)
class Merges:
    """Which neighbouring ids merge into which id, and how early."""

    byte_ids: np.ndarray  # id of every single byte
    pairs: np.ndarray  # sorted keys: first id << 32 | second id
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def build(cls, byte_ids: list[int], rules: list[tuple[int, int, int, int]]) -> Merges:
        """From rules (first id, second id, rank, merged id)."""
        table = np.array(rules, np.int64).reshape(-1, 4)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        return cls(np.array(byte_ids, np.int64), np.append(keys[order], NONE),
                   np.append(table[order, 2], NONE), np.append(table[order, 3], -1))

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Merges:
        """From ranked token bytes, where a token's rank is also its id."""
        rules = [(ranks[t[:i]], ranks[t[i:]], rank, rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        return cls.build([ranks[bytes([b])] for b in range(256)], rules)

    def _look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = first << 32 | second
        at = np.searchsorted(self.pairs, keys)
        hit = self.pairs[at] == keys
        return np.where(hit, self.ranks[at], NONE), self.results[at]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each piece.

        In every piece the pair of lowest rank merges first, the leftmost of
        equals; one merge in every unfinished piece makes a step.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        long = {i: self._merge_long(pieces[i]) for i in np.flatnonzero(sizes > LONG_PIECE)}
        kept = [b"" if i in long else p for i, p in enumerate(pieces)] if long else pieces
        ids = self.byte_ids[np.frombuffer(b"".join(kept), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, kept), np.int64, len(kept)))
        done = [(np.full(len(x), i), np.array(x, np.int64)) for i, x in long.items()]
        rank, result = self._pairs_of(ids, owner)
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts),
                             np.diff(np.append(starts, len(owner))))
            open_ = best < NONE
            if not open_.all():
                done.append((owner[~open_], ids[~open_]))
                ids, owner, rank, result, best = (x[open_] for x in (ids, owner, rank, result, best))
                if not len(ids):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = result[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # one id before each is gone
            ids, owner, rank, result = ids[keep], owner[keep], rank[keep], result[keep]
            for i in (at, at[at > 0] - 1):
                same = i + 1 < len(ids)
                same[same] = owner[i[same]] == owner[i[same] + 1]
                rank[i[~same]] = NONE
                rank[i[same]], result[i[same]] = self._look_up(ids[i[same]], ids[i[same] + 1])
        if not done:
            return ids, sizes
        owners, out = (np.concatenate(x) for x in zip(*done))
        return out[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(pieces))

    def _pairs_of(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, result = self._look_up(ids[:-1], ids[1:])
        rank[owner[:-1] != owner[1:]] = NONE
        end = min(1, len(ids))
        return np.append(rank, [NONE] * end), np.append(result, [-1] * end)

    @cached_property
    def _table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.results.tolist())))

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one piece of any length."""
        table = self._table
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                found = table.get(ids[i] << 32 | ids[after[i]])
                if found:
                    heapq.heappush(heap, (found[0], i, ids[i], ids[after[i]], found[1]))

        for i in range(size - 1):
            offer(i)
        while heap:
            _, i, first, second, merged = heapq.heappop(heap)
            j = after[i]
            if ids[i] != first or j >= size or ids[j] != second:
                continue  # one of the two has changed since
            ids[i], ids[j], after[i] = merged, -1, after[j]
            before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]


class PieceCache:
    """Ids of distinct pieces met so far in a task, found by the pieces' hashes.

    The cache starts anew when it is full, so its size is bounded.
    """

    LIMIT = 500_000

    def __init__(self, merges: Merges):
        self.merges = merges
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def find(self, hashes: np.ndarray, strings: list[str]) -> np.ndarray:
        """Positions in ``sizes`` of the given pieces; pieces not met before are merged now."""
        if len(self.known) + len(hashes) > self.LIMIT:
            self._clear()
        keys = hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            self.known.update(zip([keys[i] for i in new], range(len(self.sizes), 1 << 62)))
            pieces = [strings[i].encode() for i in new]
            ids, sizes = self.merges.merge(pieces)
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
