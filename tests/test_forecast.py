"""Forecasts of fault days use earlier days only."""

import datetime as dt

import numpy as np
import pytest

from faultline.operators.forecast import forecast_fault_days

START = dt.date(2024, 1, 1)
POOLED = "Date timestamp_ntz, log_X1 double, log_X2 double, log_X3 double, log_X4 double"


def days(spark, levels, faults):
    """Two readings a day; a fault day follows a day with a high level."""
    at = [dt.datetime.combine(START, dt.time()) + dt.timedelta(days=k) for k in range(len(levels))]
    pooled = spark.createDataFrame([(d, 0.0, 0.0, float(v) + e, 0.0) for d, v in zip(at, levels) for e in (0.0, 0.1)], POOLED)
    labelled = spark.createDataFrame([(d, int(f)) for d, f in zip(at, faults) if f is not None], "Date timestamp_ntz, label int")
    return pooled, labelled


def forecast(spark, levels, faults):
    rows = forecast_fault_days(*days(spark, levels, faults), test_days=30).collect()
    return {(r["day"] - START).days: (r["probability"], r["fault"]) for r in rows}


def test_high_levels_foretell_faults_and_later_values_change_nothing(spark):
    rng = np.random.default_rng(1)
    levels = rng.random(150) * 2 + 8 * (rng.random(150) < 0.3)
    faults = [False, *(levels[:-1] > 5)]
    found = forecast(spark, levels, faults)
    assert sorted(found) == list(range(120, 151)) and found[150][1] is None
    assert np.mean([(p > 0.5) == f for p, f in found.values() if f is not None]) > 0.9
    changed = levels.copy()
    changed[140:] = 50
    again = forecast(spark, changed, faults)
    assert all(again[d][0] == pytest.approx(found[d][0], abs=1e-9) for d in range(120, 141))


def test_one_kind_of_day_is_forecast_for_ever(spark):
    levels = np.arange(40) % 3
    assert {p for p, _ in forecast(spark, levels, [False] * 40).values()} == {0.0}
    assert {p for p, _ in forecast(spark, levels, [True] * 40).values()} == {1.0}
    assert forecast(spark, levels, [None] * 40) == {}
