"""Nearest candidates against a comparison of all with all, over small boxes and groups."""

import numpy as np
import pytest

from faultline.operators.neighbours import cut_space, nearest

AXES = ["x", "y", "z"]


def brute_force(points, candidates, k):
    found = {}
    for p in set(points):
        near = sorted((float(np.sqrt(sum((a - b) ** 2 for a, b in zip(p, c[1:])))), c[0]) for c in set(candidates))
        found |= {(*p, rank): (row_id, distance) for rank, (distance, row_id) in enumerate(near[:k], 1)}
    return found


@pytest.mark.parametrize("group_rows", [10_000, 40])
def test_equals_a_comparison_of_all_with_all(spark, group_rows):
    draw = np.random.default_rng(5)
    # Whole numbers make ties; a third of all candidates share one place, and some rows are repeated.
    places = np.vstack([np.tile([1.0, 0.0, 0.0], (200, 1)), draw.integers(0, 12, (400, 3)).astype(float)])
    candidates = [(int(i), *map(float, p)) for i, p in zip(draw.permutation(600), places)]
    points = [tuple(map(float, p)) for p in np.vstack([draw.integers(-3, 15, (40, 3)), [[1, 0, 0]] * 5, [[90, 90, 90]]])]
    tables = spark.createDataFrame(points, "x double, y double, z double"), spark.createDataFrame(candidates + candidates[:50], "ID long, x double, y double, z double")
    rows = nearest(*tables, AXES, 4, box_rows=30, group_rows=group_rows).collect()
    found = {(r["x"], r["y"], r["z"], r["rank"]): (r["near_id"], r["distance"]) for r in rows}
    assert len(rows) == len(found) and found == brute_force(points, candidates, 4)


def test_equal_places_are_not_cut():
    boxes = cut_space(np.ones((50, 3)), 2, 3)
    assert np.isinf(boxes.cut).all() and set(boxes.own(np.array([[0.0, 1, 5], [1, 1, 1]]))) == {0}
