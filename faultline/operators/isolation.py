"""Isolation-forest anomaly score over the sensor logs.

Isolation forests fit each tree on a small random subsample (256 rows by
design), so fitting gathers only trees x 256 sampled rows on the driver,
whatever the table size.  Scoring is distributed: the fitted trees (a few
small arrays) travel with the task and each partition is scored in
vectorised NumPy, which receives nothing but the logs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.boosting import FittedTrees, LeafTables
from faultline.operators.training import feature_matrix

SUBSAMPLE = 256
TREES = 100


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


@dataclass
class IsolationForest:
    features: list[str]
    # One array per tree, rows = nodes: feature (-1 for a leaf), threshold, left, right, leaf size.
    trees: list[np.ndarray]
    subsample: int


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> np.ndarray:
    nodes: list[list[float]] = []

    def build(rows: np.ndarray, depth: int) -> int:
        i = len(nodes)
        nodes.append([-1.0, 0.0, -1.0, -1.0, float(len(rows))])
        if depth >= limit or len(rows) <= 1:
            return i
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        candidates = np.nonzero(hi > lo)[0]
        if len(candidates) == 0:
            return i
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        left = build(rows[rows[:, f] < t], depth + 1)
        right = build(rows[rows[:, f] >= t], depth + 1)
        nodes[i] = [float(f), t, float(left), float(right), float(len(rows))]
        return i

    build(x, 0)
    return np.array(nodes)


def _path_lengths(forest: IsolationForest) -> FittedTrees:
    """The forest as trees whose leaves hold the path length of the rows that end there."""
    roots, child, value = [], [], []
    for tree in forest.trees:
        start = len(value)
        roots.append(start)
        depth = [0] * len(tree)
        for at, (feature, _, left, right, size) in enumerate(tree.tolist()):
            if feature < 0:
                child.append((start + at, start + at))
                value.append(depth[at] + _c(size))
            else:
                depth[int(left)] = depth[int(right)] = depth[at] + 1
                child.append((start + int(left), start + int(right)))
                value.append(0.0)
    nodes = np.concatenate(forest.trees)
    # Rows below a threshold go left here, and rows up to a cut there.
    cut = np.nextafter(nodes[:, 1], -np.inf)
    feature = np.maximum(nodes[:, 0], 0).astype(np.int64)
    return FittedTrees(0.0, 0, np.array(roots), feature, cut, np.array(child), np.array(value), np.zeros((len(value), 3)))


def fit(df: DataFrame, features: Sequence[str], trees: int = TREES, subsample: int = SUBSAMPLE, seed: int = 42) -> IsolationForest:
    """Fit on `trees` random subsamples of `subsample` rows each (nulls as 0)."""
    want = trees * subsample
    # The subsample is the algorithm's own input, bounded by trees x subsample rows.
    # A hash of the whole row picks it, so every row has the same chance however the table is stored.
    sample = (
        df.orderBy(F.xxhash64(F.lit(seed), *df.columns))
        .limit(want)
        .select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
        .toPandas()
        .to_numpy()
    )
    rng = np.random.default_rng(seed)
    limit = int(math.ceil(math.log2(max(subsample, 2))))
    grown = []
    for _ in range(trees):
        take = rng.choice(len(sample), size=min(subsample, len(sample)), replace=False) if len(sample) else []
        grown.append(_grow(sample[take], rng, limit))
    return IsolationForest(list(features), grown, subsample)


def score(df: DataFrame, forest: IsolationForest, out_col: str = "iso_score") -> DataFrame:
    """Adds the anomaly score in (0, 1]; higher means easier to isolate."""
    paths = _path_lengths(forest)
    trees = max(len(forest.trees), 1)
    norm = _c(forest.subsample)

    @F.arrow_udf("double")
    def isolated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = LeafTables(paths)
        for features in batches:
            total = np.zeros(len(features))
            for total in tables.margins(feature_matrix(features)):
                pass
            yield pa.array(np.power(2.0, -(total / trees) / norm))

    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in forest.features]
    return df.withColumn(out_col, isolated(F.array(*values)))
