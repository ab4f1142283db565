"""Counting phrases of numbered words in bounded memory.

The trie is shallow: a phrase's group and first word lead to a container, a
hash table from its remaining words to a count.  A container that grows too
large bursts into a branch with one container for each next word.
"""

from __future__ import annotations

from array import array

import numpy as np

#: Word numbers have so many bits; three of them share a 64-bit integer.
WORD_BITS = 21
#: A container with more entries bursts.
BURST = 4096


class Branch(dict):
    """Containers or further branches by next word."""


class PhraseTrie:
    """Counts by head (group and first word) and up to three remaining words packed into one integer."""

    def __init__(self, remaining: int) -> None:
        self.remaining = remaining
        self.root = Branch()
        self.entries = 0

    def add(self, heads: np.ndarray, rests: np.ndarray) -> None:
        """Count one occurrence for every pair of head and rest."""
        if self.remaining == 1:
            both = np.sort((heads << WORD_BITS) + rests)  # much quicker than ordering by two keys
            heads, rests = both >> WORD_BITS, both & ((1 << WORD_BITS) - 1)
        else:
            order = np.lexsort((rests, heads))
            heads, rests = heads[order], rests[order]
        new = np.ones(len(heads), bool)
        new[1:] = (heads[1:] != heads[:-1]) | (rests[1:] != rests[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=len(heads)).tolist()
        self._insert(self.root, heads[starts], rests[starts], counts, self.remaining)

    def _insert(self, branch: Branch, keys: np.ndarray, rests: np.ndarray, counts: list[int], remaining: int) -> None:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        packed = rests.tolist()
        for key, first, last in zip(keys[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            node = branch.get(key)
            if isinstance(node, Branch):
                shift = WORD_BITS * (remaining - 1)
                own = rests[first:last]
                self._insert(node, own >> shift, own & ((1 << shift) - 1), counts[first:last], remaining - 1)
                continue
            if node is None:
                node = branch[key] = {}
            before = len(node)
            for rest, count in zip(packed[first:last], counts[first:last]):
                node[rest] = node.get(rest, 0) + count
            self.entries += len(node) - before
            if len(node) > BURST and remaining > 1:
                branch[key] = _burst(node, remaining)

    def take_largest(self, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until `keep` entries are left; return their heads, rests and counts."""
        sizes = {head: _size(node) for head, node in self.root.items()}
        taken, lengths, rests, counts = [], [], array("q"), array("q")
        for head in sorted(sizes, key=sizes.get, reverse=True):
            if self.entries <= keep:
                break
            self.entries -= sizes[head]
            taken.append(head)
            lengths.append(sizes[head])
            _flatten(self.root.pop(head), self.remaining, 0, rests, counts)
        heads = np.repeat(np.array(taken, np.int64), np.array(lengths, np.int64))
        return heads, np.frombuffer(rests, np.int64), np.frombuffer(counts, np.int64)


def _burst(container: dict[int, int], remaining: int) -> Branch:
    shift = WORD_BITS * (remaining - 1)
    branch = Branch()
    for rest, count in container.items():
        branch.setdefault(rest >> shift, {})[rest & ((1 << shift) - 1)] = count
    return branch


def _size(node: dict) -> int:
    return sum(map(_size, node.values())) if isinstance(node, Branch) else len(node)


def _flatten(node: dict, remaining: int, before: int, rests: array, counts: array) -> None:
    """Append the rests and counts below a node; `before` holds the words on the way there."""
    if isinstance(node, Branch):
        for key, child in node.items():
            _flatten(child, remaining - 1, before + (key << (WORD_BITS * (remaining - 1))), rests, counts)
    else:
        rests.extend(before + rest for rest in node) if before else rests.extend(node)
        counts.extend(node.values())
