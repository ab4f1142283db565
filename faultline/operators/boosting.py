"""Histogram gradient boosting of one model inside one Spark task.

Trees grow best split first up to a leaf cap, with second-order leaf values
and L1/L2 penalties on them.  faultline.operators.training decides which rows
a fit sees and runs many fits side by side; nothing here knows of Spark.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Rows per histogram pass: their bin keys stay in the processor's cache.
BLOCK = 8192

# Joint values of the features that are counted together.
JOINT_VALUES = 4096


@dataclass(frozen=True)
class BoostedTrees:
    """Settings of one boosted-tree learner; min_rows_per_leaf counts stored rows, copies included."""

    name: str
    rounds: int
    learning_rate: float
    max_depth: int
    min_rows_per_leaf: int
    max_leaves: int = 63
    subsample: float = 1.0
    feature_fraction: float = 0.8
    positive_weight: float = 115.0
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42
    max_bins: int = 128


@dataclass
class FittedTrees:
    """All trees in flat arrays: a row goes to child[node, 1] where its feature exceeds the cut.

    A leaf is its own child, so walking `depth` steps from a root ends in a leaf.
    `sums` has a row per node: gradient, curvature and stored rows that reached it.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    sums: np.ndarray

    def margins(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Log odds of each row after every round; the array is reused between rounds."""
        return LeafTables(self).margins(x)

    def split_counts(self, width: int) -> list[int]:
        """Number of internal nodes splitting on each of `width` features."""
        inner = self.child[:, 0] != np.arange(len(self.child))
        return np.bincount(self.feature[inner], minlength=width).tolist()


class LeafTables:
    """Finds the leaves of many rows without walking down the trees.  Build it once for many batches of rows.

    A tree's leaves are bits, 64 to a word.  For every feature a table says
    which leaves a value leaves open, and the one that is open under all
    features is the row's leaf.
    """

    def __init__(self, model: FittedTrees):
        self.base = model.base
        inner = model.child[:, 0] != np.arange(len(model.child))
        # A value counts as the number of cuts below it.
        rank = np.zeros(len(model.cut), np.int64)
        self.cuts = {}
        for f in np.unique(model.feature[inner]).tolist():
            at = np.flatnonzero(inner & (model.feature == f))
            self.cuts[f], rank[at] = np.unique(model.cut[at], return_inverse=True)
        # The model may hold more trees than it has roots: the last one ends where no node has a later child.
        last = int(model.roots[-1])
        latest = np.maximum.accumulate(model.child[last:].max(axis=1)) - last
        ends = [*model.roots[1:].tolist(), last + int((latest == np.arange(len(latest))).argmax()) + 1]
        self.trees = [self._words(model, rank, root, end) for root, end in zip(model.roots.tolist(), ends)]

    def _words(self, model: FittedTrees, rank: np.ndarray, root: int, end: int) -> list[tuple[list, np.ndarray]]:
        """Per 64 leaves of a tree: (feature, open leaves by rank) of each feature that closes any, and the leaves' values."""
        child = (model.child[root:end] - root).tolist()
        below, values = [0] * len(child), []
        for at in range(len(child) - 1, -1, -1):
            left, right = child[at]
            if left == at:
                below[at] = 1 << len(values)
                values.append(model.value[root + at])
            else:
                below[at] = below[left] | below[right]
        splits = [
            (feature, cut + 1, below[left], below[right])
            for at, (feature, cut, (left, right)) in enumerate(zip(model.feature[root:end].tolist(), rank[root:end].tolist(), child))
            if left != at
        ]
        words = []
        for first in range(0, len(values), 64):
            held = values[first : first + 64]
            every = (1 << len(held)) - 1
            tables: dict[int, np.ndarray] = {}
            for feature, above, left, right in splits:
                left, right = left >> first & every, right >> first & every
                if left or right:
                    if feature not in tables:
                        tables[feature] = np.full(len(self.cuts[feature]) + 1, every, np.uint64)
                    tables[feature][:above] &= np.uint64(every ^ right)
                    tables[feature][above:] &= np.uint64(every ^ left)
            # As a float, the bit of leaf k has the exponent field 1023 + k, and no bit has 0.
            by_exponent = np.zeros(1023 + 64)
            by_exponent[1023 : 1023 + len(held)] = held
            words.append((list(tables.items()), by_exponent))
        return words

    def margins(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Log odds of each row after every round; the array is reused between rounds."""
        ranks = {f: np.searchsorted(cuts, np.where(np.isnan(x[:, f]), -np.inf, x[:, f])) for f, cuts in self.cuts.items()}
        total = np.full(len(x), self.base)
        leaf, left_open = np.empty(len(x), np.uint64), np.empty(len(x), np.uint64)
        number, added = np.empty(len(x)), np.empty(len(x))
        exponent = number.view(np.int64)
        for words in self.trees:
            for tables, values in words:
                leaf.fill(1 if not tables else np.iinfo(np.uint64).max)
                for feature, table in tables:
                    # Every rank is within its table; "wrap" only spares NumPy a copy.
                    table.take(ranks[feature], out=left_open, mode="wrap")
                    np.bitwise_and(leaf, left_open, out=leaf)
                number[:] = leaf
                np.right_shift(exponent, 52, out=exponent)
                values.take(exponent, out=added, mode="wrap")
                total += added
            yield total


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-margin))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """Upper limits of all bins but the last.

    Half of them split the rows evenly and half the distinct values, so that
    rare extreme readings keep bins of their own.
    """
    values = np.unique(column)
    if len(values) <= bins:
        return values[:-1]
    steps = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    return np.unique([np.quantile(c, steps, method="lower") for c in (column, values)])


def _penalised(gradient: np.ndarray, preset: BoostedTrees) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - preset.l1, 0.0)


@dataclass
class Bundle:
    """Features that take few joint values: rows are counted by those, and every feature's bins read off."""

    codes: np.ndarray  # joint value of each row
    bins: dict[int, np.ndarray]  # feature: its bin in each joint value


def _joined(bundle: Bundle, feature: int, codes: np.ndarray, most: int) -> Bundle | None:
    """The bundle with one more feature, unless that makes more than `most` joint values."""
    bins = int(codes.max()) + 1
    joint = bundle.codes * bins + codes
    seen = np.flatnonzero(np.bincount(joint))
    if len(seen) > most:
        return None
    number = np.zeros(seen[-1] + 1, np.intp)
    number[seen] = np.arange(len(seen))
    return Bundle(number[joint], {f: b[seen // bins] for f, b in bundle.bins.items()} | {feature: seen % bins})


def _bundles(codes: np.ndarray) -> list[Bundle]:
    """Puts each feature into the bundle where it adds fewest joint values, or into one of its own.

    A reading's logs, flags and calendar parts follow from few values, so that
    a pass over the rows counts a bundle in place of many features.
    """
    found: list[Bundle] = []
    some = slice(None, None, max(1, len(codes) // BLOCK))
    for feature in range(codes.shape[1]):
        column = codes[:, feature]

        def growth(at: int) -> int:
            own = found[at].codes[some]
            return len(np.unique(own * 65536 + column[some])) - len(np.unique(own))

        for at in sorted(range(len(found)), key=growth)[:2]:
            if wider := _joined(found[at], feature, column, JOINT_VALUES):
                found[at] = wider
                break
        else:
            found.append(Bundle(column.astype(np.intp), {feature: np.arange(int(column.max()) + 1)}))
    return found


class Histograms:
    """Gradient, curvature and row count per (feature, bin) over some rows of a training table."""

    def __init__(self, codes: np.ndarray, bins: int):
        self.codes, self.bins = codes, bins
        self.bundles = _bundles(codes) if len(codes) > BLOCK else []
        # Per feature: its bundle's joint values in order of the feature's bins, the bins that occur, and where each starts.
        self.runs = {}
        for bundle in self.bundles:
            # Picking rows from short codes moves a quarter of the memory.
            bundle.codes = bundle.codes.astype(np.uint16)
            for feature, own in bundle.bins.items():
                order = np.argsort(own, kind="stable")
                self.runs[feature] = order, *np.unique(own[order], return_index=True)

    def choose(self, usable: np.ndarray) -> None:
        """Limits the histograms to these features."""
        self.usable = usable
        self.offsets = np.arange(len(usable)) * self.bins
        self.counted, places, keys, starts, size, read = [], [], [], [], 0, 0
        for bundle in self.bundles:
            held = [(i, self.runs[f]) for i, f in enumerate(usable.tolist()) if f in bundle.bins]
            if held:
                width = len(held[0][1][0])
                self.counted.append((bundle.codes, size, width))
                for i, (order, own, first) in held:
                    places.append(order + size)
                    keys.append(own + i * self.bins)
                    starts.append(first + read)
                    read += width
                size += width
        self.size = size
        if places:
            self.places, self.keys, self.starts = map(np.concatenate, (places, keys, starts))

    def over(self, stats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        width = len(self.usable)
        if not self.bundles or len(rows) * width < len(self.places):
            return self._direct(stats, rows)
        everything = len(rows) == len(self.codes)
        own = stats if everything else [stat.take(rows) for stat in stats]
        joint = np.empty((3, self.size))
        for codes, start, size in self.counted:
            codes = (codes if everything else codes.take(rows)).astype(np.intp)
            for sums, stat in zip(joint, own):
                sums[start : start + size] = np.bincount(codes, stat, size)
        out = np.zeros((3, width * self.bins))
        for total, sums in zip(out, joint):
            total[self.keys] = np.add.reduceat(sums.take(self.places), self.starts)
        return out.reshape(3, width, self.bins)

    def _direct(self, stats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        width = len(self.usable)
        out = np.zeros((3, width * self.bins))
        for start in range(0, len(rows), BLOCK):
            part = rows[start : start + BLOCK]
            keys = (self.codes[part[:, None], self.usable] + self.offsets).ravel()
            for total, stat in zip(out, stats):
                total += np.bincount(keys, np.repeat(stat[part], width), len(total))
        return out.reshape(3, width, self.bins)


def _best_split(hist: np.ndarray, preset: BoostedTrees) -> tuple[float, int, int]:
    """(gain, feature, bin) of the best cut after a bin; gain 0 where none is allowed."""
    left = hist.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left

    def score(side):
        return _penalised(side[0], preset) ** 2 / (np.maximum(side[1], 0.0) + preset.l2)

    gain = score(left) + score(right) - score(whole)
    gain[np.minimum(left[2], right[2]) < preset.min_rows_per_leaf] = 0.0
    feature, cut = divmod(int(gain.argmax()), hist.shape[2])
    return float(gain[feature, cut]), feature, cut


def _grow(histograms: Histograms, stats: np.ndarray, preset: BoostedTrees):
    """One tree as [feature, bin, left, right, value, sums] nodes (bin -1 in leaves), and the rows of each leaf."""
    nodes: list[list] = []
    leaves: dict[int, np.ndarray] = {}
    waiting: list[tuple] = []

    def add(rows, sums, hist, depth):
        gradient, curvature, count = sums
        at = len(nodes)
        value = -preset.learning_rate * _penalised(gradient, preset) / (max(curvature, 0.0) + preset.l2)
        nodes.append([0, -1, at, at, value, (gradient, curvature, count)])
        leaves[at] = rows
        if hist is not None and count >= 2 * preset.min_rows_per_leaf:
            gain, feature, cut = _best_split(hist, preset)
            if gain > 1e-9:
                heapq.heappush(waiting, (-gain, at, feature, cut, depth, hist))
        return at

    everything = np.arange(len(histograms.codes))
    hist = histograms.over(stats, everything)
    add(everything, hist[:, 0].sum(axis=1), hist if preset.max_depth else None, 0)
    while waiting and len(leaves) < preset.max_leaves:
        _, at, feature, cut, depth, hist = heapq.heappop(waiting)
        rows = leaves.pop(at)
        low = histograms.codes[:, histograms.usable[feature]].take(rows) <= cut
        sides = [rows[low], rows[~low]]
        sums = [hist[:, feature, : cut + 1].sum(axis=1), hist[:, feature, cut + 1 :].sum(axis=1)]
        hists = [None, None]
        # Leaves that will never be split need no histogram.
        if depth + 1 < preset.max_depth and len(leaves) + 2 < preset.max_leaves:
            small = int(len(sides[1]) < len(sides[0]))
            part = histograms.over(stats, sides[small])
            hists = [hist - part, part] if small else [part, hist - part]
        nodes[at][:4] = [feature, cut, *(add(*side, depth + 1) for side in zip(sides, sums, hists))]
    return nodes, leaves


def fit(preset: BoostedTrees, x: np.ndarray, y: np.ndarray, copies: np.ndarray) -> FittedTrees:
    """Fit log-loss boosting to rows x with labels y, each standing for `copies` stored rows."""
    rng = np.random.default_rng(preset.seed)
    n, width = x.shape
    cuts = [_cuts(x[:, f], preset.max_bins) for f in range(width)]
    bins = max(len(c) for c in cuts) + 1
    codes = np.empty((n, width), np.uint8 if bins <= 256 else np.uint16, order="F")
    for f, c in enumerate(cuts):
        codes[:, f] = np.searchsorted(c, x[:, f])
    weight = copies * np.where(y == 1, preset.positive_weight, 1.0)
    share = np.clip(np.average(y, weights=weight), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    roots, trees = [], []
    histograms = Histograms(codes, bins)
    for _ in range(preset.rounds):
        p = sigmoid(margin)
        stats = np.stack([(p - y) * weight, p * (1 - p) * weight, copies])
        if preset.subsample < 1:
            # Rows left out carry no weight but still reach a leaf.
            stats *= rng.random(n) < preset.subsample
        usable = np.sort(rng.permutation(width)[: max(1, round(width * preset.feature_fraction))])
        histograms.choose(usable)
        nodes, leaves = _grow(histograms, stats, preset)
        for at, rows in leaves.items():
            margin[rows] += nodes[at][4]
        start = len(trees)
        roots.append(start)
        for feature, cut, left, right, value, sums in nodes:
            feature = int(usable[feature])
            trees.append((feature, cuts[feature][cut] if cut >= 0 else np.inf, left + start, right + start, value, sums))
    feature, cut, left, right, value, sums = (np.array(column) for column in zip(*trees))
    return FittedTrees(base, preset.max_depth, np.array(roots), feature, cut, np.stack([left, right], axis=1), value, sums)
