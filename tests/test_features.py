"""Row features on hand-sized readings, including missing and boundary values."""

import datetime as dt
import math

import pytest

from faultline.operators import features as feat
from faultline.sources.readings import clean_readings

SCHEMA = "ID bigint, Date bigint, X1 double, X2 double, X3 double, X4 double, X5 double"
NAN = float("nan")
E = 2.718281828459045


def readings(spark, rows):
    return clean_readings(spark.createDataFrame(rows, SCHEMA), labelled=False)


@pytest.mark.parametrize(
    "value, log, over10, in_set, is_one",
    [
        (None, None, 0, 0, 0),
        (NAN, None, 0, 0, 0),
        (-1.0, math.log(1e-9), 0, 0, 0),
        (0.0, math.log(1e-9), 0, 0, 0),
        (1.0, 0.0, 0, 1, 1),
        (E, 1.0, 0, 1, 0),
        (2.7182818284590455, 1.0, 0, 0, 0),
        (22026.465794806718, 10.0, 0, 0, 0),
        (4.3e15, 35.997391, 1, 0, 0),
        (1.6e38, math.log(1.6e38), 1, 0, 0),
    ],
)
def test_single_value_semantics(spark, value, log, over10, in_set, is_one):
    df = readings(spark, [(1, 1608076800000, value, value, value, value, value)])
    row = feat.row_features(df, feat.EXTENDED).first()
    if log is None:
        assert row["log_X3"] is None
    else:
        assert row["log_X3"] == pytest.approx(log, abs=1e-6)
    assert row["X3_extreme"] == over10
    assert row["X4_extreme"] == over10
    assert row["any_extreme"] == over10
    assert row["X4_is_normal"] == in_set
    assert row["X3_is_one"] == is_one


def test_calendar_parts_of_epoch_ms(spark):
    row = feat.row_features(readings(spark, [(1, 1608076800000, 1.0, 1.0, 1.0, 1.0, 1.0)]), feat.BASIC).first()
    assert (row["year"], row["month"], row["dayofyear"], row["dayofweek"]) == (2020, 12, 351, 2)


def test_null_date_and_time_of_day(spark):
    df = readings(spark, [(1, None, 1.0, 1.0, 1.0, 1.0, 1.0), (2, 1608076800000 + 3_600_000, 1.0, 1.0, 1.0, 1.0, 1.0)])
    rows = {r["ID"]: r for r in feat.row_features(df, feat.BASIC).withColumnRenamed("Date", "ts").collect()}
    assert rows[1]["year"] is None and rows[1]["dayofweek"] is None
    assert rows[2]["ts"] == dt.datetime(2020, 12, 16, 1, 0)


def test_extremities_skip_or_propagate_nulls(spark):
    df = readings(spark, [(1, 0, 1.0, 5.46, None, 4.3e15, 0.0)])
    row = feat.row_features(df, feat.EXTENDED).first()
    assert row["total_log_extremity"] is None
    assert row["max_log_extremity"] == pytest.approx(35.997391, abs=1e-6)
    assert row["log_X3_times_X4"] is None
    assert row["X4_very_extreme"] == 0 and row["X3_very_extreme"] == 0


def test_preset_column_lists(spark):
    df = readings(spark, [(1, 0, 1.0, 5.46, 1.0, 1.0, 0.0)])
    basic = feat.row_features(df, feat.BASIC)
    extended = feat.row_features(df, feat.EXTENDED)
    assert len(feat.BASIC_ROW_FEATURES) == 20 and set(feat.BASIC_ROW_FEATURES) <= set(basic.columns)
    assert len(feat.EXTENDED_ROW_FEATURES) == 22 and set(feat.EXTENDED_ROW_FEATURES) <= set(extended.columns)
    assert len(feat.SINGLE_MODEL_FEATURES) == 25


def test_epoch_dates_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = feat.row_features(readings(spark, [(1, 1608076800000 + 3_600_000, 1.0, 1.0, 1.0, 1.0, 1.0)]), feat.BASIC).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["Date"] == dt.datetime(2020, 12, 16, 1, 0)
    assert (row["year"], row["month"], row["dayofyear"], row["dayofweek"]) == (2020, 12, 351, 2)
