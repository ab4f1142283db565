"""Gaps between distributions, worked out by hand and by a plain count."""

import numpy as np
import pytest

from faultline.operators.drift import compare_distributions

NAN = float("nan")


def compared(spark, train, test):
    tables = [spark.createDataFrame([(v,) for v in rows], "x double") for rows in (train, test)]
    return compare_distributions(*tables, ["x"]).first()


def test_ties_missing_values_and_signed_zeros(spark):
    # Up to 0: 1/4 and 2/4 of the values; up to 1: 3/4 and 2/4; up to 2: all and 3/4.
    row = compared(spark, [0.0, 1.0, 1.0, 2.0, None, NAN], [-0.0, 0.0, 2.0, 3.0])
    assert (row["n_train"], row["n_test"], row["missing_test"]) == (4, 4, 0.0)
    assert row["missing_train"] == pytest.approx(1 / 3) and row["drift"] == 0.25


def test_equal_proportions_and_separate_ranges(spark):
    assert compared(spark, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0] * 2)["drift"] == 0
    assert compared(spark, [1.0, 2.0], [2.5, float("inf")])["drift"] == 1


def test_empty_tables_and_columns_without_values(spark):
    row = compared(spark, [], [1.0])
    assert (row["n_train"], row["missing_train"], row["missing_test"], row["drift"]) == (0, None, 0.0, None)
    assert tuple(compared(spark, [], [])) == ("x", 0, 0, None, None, None)
    assert compared(spark, [None, NAN], [1.0])["drift"] is None


def test_many_values_over_many_ranges_match_a_plain_count(spark):
    rng = np.random.default_rng(1)
    train, test = rng.normal(size=3000).round(2), rng.normal(0.2, 1, size=1000).round(2)
    points = np.union1d(train, test)
    gap = max(abs((train <= p).mean() - (test <= p).mean()) for p in points)
    row, swapped = (compared(spark, *(t.tolist() for t in pair)) for pair in ((train, test), (test, train)))
    assert row["drift"] == swapped["drift"] == pytest.approx(gap, abs=1e-12)
