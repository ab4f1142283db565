"""Trailing deviations over readings against a direct calculation."""

import datetime as dt

import numpy as np
import pytest

from faultline.operators.trailing_spread import trailing_reading_std

START = dt.datetime(2024, 1, 1)


def spread(spark, rows):
    table = spark.createDataFrame([(START + dt.timedelta(days=d), x3, x4) for d, x3, x4 in rows], "Date timestamp_ntz, log_X3 double, log_X4 double")
    return {(r["day"] - START.date()).days: r for r in trailing_reading_std(table).collect()}


def test_gaps_between_days_and_equal_values(spark):
    found = spread(spark, [(0, 0.1, 1.0), (0, 0.1, None), (1.5, 0.1, 3.0), (6, 0.1, 5.0), (8, 9.0, 9.0), (30, 1.0, 1.0)])
    assert [tuple(found[d])[1:3] for d in (0, 1, 6, 8, 30)] == [(0, None), (2, 0.0), (3, 0.0), (2, 0.0), (0, None)]
    assert found[6]["std7_X4"] == pytest.approx(2**0.5) and found[8]["n7_X4"] == 2


def test_every_reading_weighs_the_same(spark):
    rng = np.random.default_rng(2)
    rows = [(int(d), 1e6 + float(v), float(v)) for d, v in zip(rng.integers(0, 40, 900) // 3 * 2, rng.normal(size=900))]
    found = spread(spark, rows)
    for day in {d for d, _, _ in rows}:
        before = [x for d, x, _ in rows if day - 7 <= d < day]
        assert found[day]["n7_X3"] == len(before)
        assert found[day]["std7_X3"] == (pytest.approx(np.std(before, ddof=1), rel=1e-6) if len(before) > 1 else None)
