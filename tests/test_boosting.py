"""The histogram booster on small rows, and fits that don't depend on partitioning or session."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from faultline.operators.boosting import BoostedTrees, Histograms, LeafTables, fit, sigmoid
from faultline.operators.training import fit_models
from faultline.session import remember

STUMP = BoostedTrees(
    "stump", rounds=1, learning_rate=1.0, max_depth=1, min_rows_per_leaf=2, feature_fraction=1.0, positive_weight=1.0, l1=0.0
)


def last_margin(model, x):
    for margin in model.margins(x):
        pass
    return margin


def test_one_split_has_the_leaf_values_worked_out_by_hand():
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    y = np.array([0.0, 0.0, 1.0, 1.0])
    # Base log odds 0, so each row has gradient +-0.5 and curvature 0.25: leaves -+1 / (0.5 + 1).
    margin = last_margin(fit(STUMP, x, y, np.ones(4)), x)
    np.testing.assert_allclose(margin, [-2 / 3, -2 / 3, 2 / 3, 2 / 3])


def test_leaves_respect_the_row_minimum_and_the_leaf_cap():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    preset = BoostedTrees("cap", rounds=3, learning_rate=0.3, max_depth=6, min_rows_per_leaf=20, max_leaves=7)
    model = fit(preset, x, y, np.ones(500))
    assert len(model.value) <= 3 * (2 * 7 - 1)
    before = np.full(500, model.base)
    for margin in model.margins(x):
        _, sizes = np.unique(np.round(margin - before, 12), return_counts=True)
        assert sizes.min() >= 20
        before = margin.copy()


def test_a_count_of_copies_equals_the_copies_and_constants_never_split():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 9, 300), np.ones(300)]).astype(float)
    y = (x[:, 0] > 6).astype(float)
    copies = rng.integers(1, 4, 300)
    preset = BoostedTrees("copies", rounds=5, learning_rate=0.3, max_depth=3, min_rows_per_leaf=5, feature_fraction=1.0)
    once = fit(preset, x, y, copies.astype(float))
    repeated = fit(preset, np.repeat(x, copies, axis=0), np.repeat(y, copies), np.ones(copies.sum()))
    np.testing.assert_allclose(last_margin(once, x), last_margin(repeated, x))
    assert once.split_counts(2)[1] == 0
    assert ((sigmoid(last_margin(once, x)) > 0.5) == (y == 1)).all()


def test_fits_do_not_depend_on_partitioning_and_keep_to_the_row_bound(spark):
    rows = spark.range(2000).select(
        (F.col("id") % 10 == 0).cast("int").alias("label"),
        (F.col("id") % 2).cast("int").alias("fold"),
        F.array((F.col("id") % 10).cast("double"), F.sqrt("id")).alias("features"),
    )
    preset = BoostedTrees("spark", rounds=3, learning_rate=0.3, max_depth=3, min_rows_per_leaf=5)
    for bound in (10_000, 500):
        one, two = (fit_models(rows.repartition(n), [(preset, 1), (preset, None)], bound) for n in (1, 7))
        for a, b in zip(one, two):
            np.testing.assert_array_equal(a.value, b.value)


def test_shared_objects_end_with_their_application():
    def session(name):
        return SimpleNamespace(sparkContext=SimpleNamespace(applicationId=name))

    from faultline import session as module

    kept = dict(module._SHARED)
    try:
        assert remember(session("a"), "k", lambda: 1) == remember(session("a"), "k", lambda: 2) == 1
        assert remember(session("b"), "k", lambda: 3) == 3
    finally:
        module._SHARED.clear()
        module._SHARED.update(kept)


def test_rows_counted_by_joint_values_give_every_feature_its_histogram():
    rng = np.random.default_rng(3)
    value, day = rng.integers(0, 100, 20_000), rng.integers(0, 60, 20_000)
    codes = np.column_stack([value, value > 90, day, day // 7, value // 2, rng.integers(0, 100, 20_000)]).astype(np.uint8)
    histograms = Histograms(codes, 100)
    assert len(histograms.bundles) <= 3
    histograms.choose(np.array([0, 1, 3, 4, 5]))
    stats = rng.random((3, 20_000))
    for rows in (np.arange(20_000), np.flatnonzero(value > 30)):
        found = histograms.over(stats, rows)
        for i, feature in enumerate([0, 1, 3, 4, 5]):
            expected = [np.bincount(codes[rows, feature], stat[rows], 100) for stat in stats]
            np.testing.assert_allclose(found[:, i], expected, atol=1e-9)


def test_leaves_that_are_never_split_are_not_counted_again(monkeypatch):
    counted = []
    over = Histograms.over
    monkeypatch.setattr(Histograms, "over", lambda self, stats, rows: counted.append(len(rows)) or over(self, stats, rows))
    x = np.arange(100.0)[:, None]
    y = (x[:, 0] > 70).astype(float)
    model = fit(STUMP, x, y, np.ones(100))
    assert counted == [100]
    # The leaves' sums come from their parent: 71 rows of label 0 and 29 of label 1, base log odds of 0.29.
    np.testing.assert_allclose(model.sums[:, 2], [100, 71, 29])
    np.testing.assert_allclose(model.sums[1:, 0], [71 * 0.29, -29 * 0.71])


def test_leaf_tables_find_the_leaves_that_a_walk_finds():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 4)).round(2)
    y = (np.sin(5 * x[:, 0]) + x[:, 1] * x[:, 2] > 0).astype(float)
    preset = BoostedTrees("wide", rounds=4, learning_rate=0.3, max_depth=9, min_rows_per_leaf=3, max_leaves=200)
    model = fit(preset, x, y, np.ones(3000))
    assert len(model.value) > 4 * 2 * 128
    x[0, :] = np.nan
    x[1, 2] = np.inf
    shorter = replace(model, roots=model.roots[:2])
    for some in (model, shorter):
        for row, found in zip(x[:300], last_margin(LeafTables(some), x[:300])):
            margin = some.base
            for node in some.roots:
                while some.child[node, 0] != node:
                    node = some.child[node, int(row[some.feature[node]] > some.cut[node])]
                margin += some.value[node]
            assert found == margin
