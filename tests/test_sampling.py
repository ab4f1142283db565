"""Samples and correlations that must not depend on how a table is stored or on its spread."""

import numpy as np
from pyspark.sql import functions as F

from faultline.operators import isolation, profiles
from faultline.operators.boosting import LeafTables


def test_isolation_forest_is_the_same_under_any_partitioning(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 97).cast("double").alias("x"), F.sin("id").alias("y"))
    forests = [isolation.fit(rows.repartition(n, *by), ["x", "y"], trees=4, subsample=64).trees for n, by in ((1, []), (7, ["x"]))]
    assert all((a == b).all() for a, b in zip(*forests))


def test_a_constant_sensor_has_no_correlation(spark):
    rows = spark.createDataFrame([(0, 2.0, float(k), float(k * k + 1), 1.0, 3.0) for k in range(1, 5)], "label int, X1 double, X2 double, X3 double, X4 double, X5 double")
    found = {(r["sensor_a"], r["sensor_b"]): r["correlation"] for r in profiles.sensor_log_correlations(rows).collect()}
    assert found["X1", "X2"] is None and found["X2", "X3"] > 0.9


def test_forest_leaves_hold_the_path_length_of_their_rows():
    rng = np.random.default_rng(6)
    x = rng.integers(0, 40, (400, 2)).astype(float)
    forest = isolation.IsolationForest(["a", "b"], [isolation._grow(x[rng.choice(400, 128)], rng, 7) for _ in range(3)], 128)
    *_, lengths = LeafTables(isolation._path_lengths(forest)).margins(x)
    for row, found in zip(x, lengths):
        expected = 0.0
        for tree in forest.trees:
            node, depth = 0, 0
            while tree[node, 0] >= 0:
                node, depth = int(tree[node, 2 if row[int(tree[node, 0])] < tree[node, 1] else 3]), depth + 1
            expected += depth + isolation._c(tree[node, 4])
        assert np.isclose(found, expected)
