"""Sets of positions in a text, kept in small containers and asked by rank.

Positions are cut into stretches of 65,536.  Each stretch keeps its positions
in the smallest of three containers: a sorted array (few positions), a bitmap
(many) or runs (neighbouring ones).  Running totals over the stretches tell
which container holds the position of a given rank.
"""

from __future__ import annotations

import numpy as np

STRETCH_BITS = 16
_STRETCH = 1 << STRETCH_BITS


class SortedArray:
    def __init__(self, low: np.ndarray) -> None:
        self._low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._low[rank])


class Bitmap:
    SIZE = _STRETCH // 8

    def __init__(self, low: np.ndarray) -> None:
        flags = np.zeros(_STRETCH, bool)
        flags[low] = True
        self._words = np.packbits(flags, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        upto = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        word = int(np.searchsorted(upto, rank, "right"))
        bits = np.unpackbits(self._words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - upto[word]])  # counted from the word's end


class Runs:
    def __init__(self, low: np.ndarray, starts: np.ndarray) -> None:
        """`starts` are the places in `low` at which a run of neighbours begins."""
        self._first = low[starts].astype(np.uint16)
        self._before = starts

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._before, rank, "right")) - 1
        return int(self._first[run]) + rank - int(self._before[run])


def smallest_container(low: np.ndarray) -> SortedArray | Bitmap | Runs:
    """The container that takes the fewest bytes for sorted, distinct positions below 65,536."""
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), Bitmap.SIZE):
        return Runs(low, starts)
    return SortedArray(low) if 2 * len(low) <= Bitmap.SIZE else Bitmap(low)


class BoundarySet:
    """Sorted, distinct positions (not negative)."""

    def __init__(self, positions: np.ndarray) -> None:
        stretch = positions >> STRETCH_BITS
        starts = np.flatnonzero(np.diff(stretch, prepend=-1))
        self._stretch = stretch[starts]
        self._before = np.append(starts, len(positions))
        low = positions & (_STRETCH - 1)
        self.containers = [smallest_container(low[a:b]) for a, b in zip(self._before[:-1], self._before[1:])]

    def __len__(self) -> int:
        return int(self._before[-1])

    def select(self, rank: int) -> int:
        """The position that has `rank` smaller ones in the set."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self._before, rank, "right")) - 1
        return (int(self._stretch[at]) << STRETCH_BITS) + self.containers[at].select(rank - int(self._before[at]))
