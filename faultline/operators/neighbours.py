"""The nearest rows of a table to given points, exactly, without comparing all with all.

Space is cut into boxes that hold about equally many candidates.  A point's own
box gives it `k` candidates and so a distance that bounds its search; then only
boxes that begin within that distance are searched too.  Boxes with very many
points or candidates are dealt over tasks in groups, whose findings are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialise

#: The cuts are placed by a sample of about SAMPLED candidates a box, for at most MOST_BOXES boxes.
SAMPLED, MOST_BOXES = 64, 4096
#: Distances that are held at a time.
CELLS = 2_000_000


@dataclass(frozen=True)
class Boxes:
    """A full binary tree of cuts: values up to `cut` go left; and each box's limits (a row per box)."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def own(self, points: np.ndarray) -> np.ndarray:
        """The box that each point lies in."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(points) and node[0] < len(self.cut):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.cut)

    def near(self, point: np.ndarray, radius: float) -> np.ndarray:
        """The boxes that begin within a distance of the point."""
        return np.flatnonzero(_distance(np.maximum(np.maximum(self.low - point, point - self.high), 0)) <= radius)


def _distance(gaps: np.ndarray) -> np.ndarray:
    """Lengths of vectors; always summed in the order of the axes, so that a box is never farther than what it holds."""
    total = np.zeros(gaps.shape[:-1])
    for axis in range(gaps.shape[-1]):
        total += gaps[..., axis] ** 2
    return np.sqrt(total)


def cut_space(sample: np.ndarray, levels: int, least: int) -> Boxes:
    """Halve the sample `levels` times along its widest axis; no cut leaves fewer than `least` of it on a side."""
    size = sample.shape[1]
    axis, cut = np.zeros(2**levels - 1, np.int64), np.full(2**levels - 1, np.inf)
    parts = [(sample, np.full(size, -np.inf), np.full(size, np.inf))]
    for node in range(len(cut)):
        own, low, high = parts[node]
        for a in np.argsort(-np.ptp(own, axis=0), kind="stable") if len(own) else ():
            middle = np.partition(own[:, a], len(own) // 2)[len(own) // 2]
            below = own[own[:, a] < middle, a]
            # Many equal values may reach beyond the middle; then the cut goes below them.
            value = below.max() if (own[:, a] > middle).sum() < least and len(below) else middle
            if min((left := own[:, a] <= value).sum(), (~left).sum()) >= least:
                axis[node], cut[node] = a, value
                break
        left = own[:, axis[node]] <= cut[node]
        upto, above = high.copy(), low.copy()
        upto[axis[node]] = above[axis[node]] = cut[node]
        parts += [(own[left], low, upto), (own[~left], above, high)]
    _, low, high = zip(*parts[len(cut) :])
    return Boxes(axis, cut, np.array(low), np.array(high))


def _search(points: np.ndarray, ids: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every point its k nearest places, the lower id first at equal distance: point, place and distance."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = max(1, CELLS // max(1, len(places)))
    for first in range(0, len(points), step):
        distance = _distance(points[first : first + step, None] - places[None])
        limit = np.partition(distance, k - 1, axis=1)[:, k - 1 : k] if len(places) > k else np.inf
        point, place = np.nonzero(distance <= limit)
        order = np.lexsort((ids[place], distance[point, place], point))
        point, place = point[order], place[order]
        best = np.arange(len(point)) - np.searchsorted(point, point) < k
        point, place = point[best], place[best]
        found.append((point + first, place, distance[point, place]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(points: DataFrame, candidates: DataFrame, axes: list[str], k: int, box_rows: int = 20_000, group_rows: int = 100_000) -> DataFrame:
    """Return (*axes, rank, near_id, distance): the k nearest candidates of every distinct point, all if there are fewer.

    `candidates` has a long column `ID` besides the axes, all of them finite;
    its repeated rows count once.  At equal distance the lower ID comes first.
    """
    by_place = Window.partitionBy(*axes).orderBy("ID")
    # Of candidates in one place only the first k can be among the nearest.
    rows = candidates.select("ID", *axes).distinct().withColumn("place", F.row_number().over(by_place)).where(F.col("place") <= k)
    rows, points = materialise(rows.drop("place")), materialise(points.select(*axes).distinct())
    count = rows.count()
    levels = int(np.ceil(np.log2(min(MOST_BOXES, max(1, count / box_rows)))))
    share = min(1.0, SAMPLED * 2**levels / max(count, 1))
    drawn = rows.where(F.pmod(F.xxhash64("ID"), F.lit(2**30)) < int(share * 2**30)).select(*axes).toPandas()  # about SAMPLED a box
    boxes = cut_space(drawn.to_numpy(np.float64).reshape(-1, len(axes)), levels, k)

    @F.pandas_udf("int")
    def own_box(*place: pd.Series) -> pd.Series:
        return pd.Series(boxes.own(np.column_stack(place)))

    @F.pandas_udf("array<int>")
    def other_boxes(radius: pd.Series, *place: pd.Series) -> pd.Series:
        at = np.column_stack(place)
        return pd.Series([np.setdiff1d(boxes.near(p, r), [own]) for p, r, own in zip(at, radius, boxes.own(at))], dtype=object)

    rows = materialise(rows.withColumn("box", own_box(*axes)))
    inside = materialise(_in_groups(points.withColumn("box", own_box(*axes)), rows, axes, k, group_rows))
    reached = inside.groupBy(*axes).agg(F.when(F.count("*") >= k, F.max("distance")).otherwise(float("inf")).alias("radius"))
    outside = materialise(reached.select(*axes, F.explode(other_boxes("radius", *axes)).alias("box")))
    return _first(inside.unionByName(_in_groups(outside, rows, axes, k, group_rows)), axes, k)


def _first(found: DataFrame, axes: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*axes).orderBy("distance", "near_id")
    return found.drop("rank").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _in_groups(points: DataFrame, rows: DataFrame, axes: list[str], k: int, group_rows: int) -> DataFrame:
    """Each point's k nearest rows of the boxes it is listed with.

    A box is dealt into groups of about `group_rows` points and as many rows; every pair of groups is a task's work.
    """
    groups = [
        t.groupBy("box").agg(F.ceil(F.count("*") / group_rows).cast("int").alias(name)) for t, name in ((points, "point_groups"), (rows, "row_groups"))
    ]
    sizes = materialise(groups[0].join(groups[1], "box"))  # a row per box

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        number = F.pmod(F.xxhash64(*axes, *(["ID"] if "ID" in table.columns else [])), F.col(own)).cast("int").alias(own[:-1])
        copies = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        cell = F.struct("box", "point_group", "row_group").alias("cell")
        return table.join(sizes, "box").select(*table.columns, number, copies).select(*table.drop("box").columns, cell)

    def search(points: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["ID"].to_numpy(np.int64)
        point, place, distance = _search(points[axes].to_numpy(np.float64), ids, rows[axes].to_numpy(np.float64), k)
        return points[axes].iloc[point].assign(near_id=ids[place], distance=distance)

    left, right = dealt(points, "point_groups", "row_groups"), dealt(rows, "row_groups", "point_groups")
    schema = ", ".join(f"{a} double" for a in axes) + ", near_id long, distance double"
    return _first(left.groupBy("cell").cogroup(right.groupBy("cell")).applyInPandas(search, schema), axes, k)
