"""Thresholds, F1, the one-pass sweep and the classification report."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.operators import metrics

CASES = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.305), (0, 0.205), (0, 0.105), (1, 0.055)]


def scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double")


def test_grids_match_a_half_open_range():
    for step, n in ((0.01, 89), (0.005, 178)):
        grid = metrics.threshold_grid(step)
        assert len(grid) == n
        assert grid == [float(x) for x in np.arange(0.01, 0.90, step)]


def test_score_equal_to_threshold_is_positive(spark):
    row = metrics.f1_at_threshold(scored(spark, CASES), 0.5).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (2, 1, 1, 3)
    assert row["f1"] == pytest.approx(2 / 3)


def test_classification_report(spark):
    pred = metrics.apply_threshold(scored(spark, CASES), 0.5)
    rows = {r["row"]: r for r in metrics.classification_report(pred).collect()}
    assert rows["Anomaly"]["f1"] == pytest.approx(2 / 3) and rows["Anomaly"]["support"] == 3
    assert rows["Normal"]["f1"] == pytest.approx(0.75) and rows["Normal"]["support"] == 4
    assert rows["accuracy"]["f1"] == pytest.approx(5 / 7) and rows["accuracy"]["precision"] is None
    assert rows["macro avg"]["f1"] == pytest.approx(0.708333, abs=1e-6)


def test_best_threshold_lowest_of_ties(spark):
    best = {r["step"]: r for r in metrics.best_threshold(metrics.threshold_sweep(scored(spark, CASES))).collect()}
    assert best[0.01]["threshold"] == pytest.approx(0.31)


def test_best_threshold_fallback(spark):
    rows = [(0, s) for _, s in CASES]
    best = metrics.best_threshold(metrics.threshold_sweep(scored(spark, rows))).collect()
    assert all(r["threshold"] == 0.5 and r["f1"] == 0.0 for r in best)


def test_cv_summary_population_std(spark):
    per_fold = spark.createDataFrame([(0, 0.5), (1, 0.7), (2, 0.9)], "fold int, f1 double")
    row = metrics.cv_summary(per_fold).first()
    assert row["folds"] == 3 and row["mean_f1"] == pytest.approx(0.7) and row["std_f1"] == pytest.approx(0.163299, abs=1e-6)


def brute_force(rows, threshold):
    tp = sum(1 for y, s in rows if y == 1 and s >= threshold)
    fp = sum(1 for y, s in rows if y == 0 and s >= threshold)
    fn = sum(1 for y, s in rows if y == 1 and s < threshold)
    return tp, fp, fn


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.one_of(st.floats(0, 1), st.sampled_from(metrics.threshold_grid(0.005)))),
        min_size=1,
        max_size=60,
    )
)
def test_one_pass_sweep_equals_brute_force(spark, rows):
    sweep = metrics.threshold_sweep(scored(spark, rows)).collect()
    assert len(sweep) == 89 + 178
    for r in sweep:
        assert (r["tp"], r["fp"], r["fn"]) == brute_force(rows, r["threshold"])


def test_blend_weights(spark):
    df = spark.createDataFrame([(0.2, 0.6)], "a double, b double")
    assert metrics.blend_scores(df, ["a", "b"]).first()["blend"] == pytest.approx(0.4)
    with pytest.raises(ValueError):
        metrics.blend_scores(df, ["a", "b"], [0.7, 0.7])


def test_same_date_flip(spark):
    import datetime as dt

    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, d1, 0.9), (2, d1, 0.8), (3, d1, 0.45),  # others positive: 3 is borderline and flips
        (4, d2, 0.9), (5, d2, 0.1), (6, d2, 0.45),  # 5 is negative, so 6 keeps 0
        (7, None, 0.45),                            # no date: never flipped
        (8, dt.datetime(2024, 1, 3), 0.45),         # alone on its date: never flipped
        (9, dt.datetime(2024, 1, 4), 0.9), (10, dt.datetime(2024, 1, 4), 0.4), (11, dt.datetime(2024, 1, 4), 0.3),  # both borderline: both flip
    ]
    df = spark.createDataFrame(rows, "ID bigint, Date timestamp_ntz, probability double")
    out = {r["ID"]: r for r in metrics.flip_same_date(df, 0.5, 0.5).collect()}
    assert out[3]["flipped"] and out[3]["target"] == "1"
    assert [out[i]["target"] for i in (1, 2, 4, 5, 6, 7, 8)] == ["1", "1", "1", "0", "0", "0", "0"]
    assert {k for k, r in out.items() if r["flipped"]} == {3, 10, 11}
