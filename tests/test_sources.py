"""Ingest checks and the CSV sink."""

import datetime as dt

import pytest

from faultline.sources.readings import LabelError, SchemaError, ingest_labelled, ingest_unlabelled

SCHEMA = "ID bigint, Date bigint, X1 double, X2 double, X3 double, X4 double, X5 double, target string"
NAN = float("nan")

# Made-up readings with the label forms the ingest must tell apart.
ROWS = [
    (1, 1608076800000, 1.0, 5.46, 1.0, 1.0, 0.0, "0"),
    (2, 1608076800000, NAN, 5.46, 1.0, 1.0, 0.0, "1"),
    (3, None, 1.0, 5.46, 1.0, 1.0, 0.0, "1"),
    (4, 1608076800000, 1.0, 5.46, 1.0, 1.0, 0.0, None),
    (5, 1608076800000, 1.0, 5.46, 1.0, 1.0, 0.0, " 1"),
    (6, 1608076800000, 1.0, 5.46, 1.0, 1.0, 0.0, "1.0"),
    (7, 1608076800000, 1.0, 5.46, 1.0, 1.0, 0.0, ""),
]


def test_labelled_ingest_splits_valid_and_quarantined(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    ing = ingest_labelled(df)
    rows = {r["ID"]: r for r in ing.rows.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["X1"] is None and rows[2]["label"] == 1
    assert rows[1]["Date"] == dt.datetime(2020, 12, 16) and rows[3]["Date"] is None
    assert sorted(r["ID"] for r in ing.quarantine.collect()) == [4, 5, 6, 7]
    assert ing.rows.count() + ing.quarantine.count() == df.count()
    assert ing.n_columns == 8


def test_fail_option_raises_on_invalid_labels(spark):
    with pytest.raises(LabelError):
        ingest_labelled(spark.createDataFrame(ROWS, SCHEMA), on_invalid="fail")
    ok = ingest_labelled(spark.createDataFrame(ROWS[:3], SCHEMA), on_invalid="fail")
    assert ok.rows.count() == 3


def test_timestamp_dates_and_integer_targets_are_accepted(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2021, 1, 2, 3, 4), 1.0, 5.46, 1.0, 1.0, 0.0, 1)],
        "ID bigint, Date timestamp_ntz, X1 double, X2 double, X3 double, X4 double, X5 double, target int",
    )
    row = ingest_labelled(df).rows.first()
    assert row["Date"] == dt.datetime(2021, 1, 2, 3, 4) and row["label"] == 1


def test_schema_check(spark):
    df = spark.createDataFrame([(1, 0, 1.0)], "ID bigint, Date bigint, X1 double")
    with pytest.raises(SchemaError):
        ingest_unlabelled(df)
    bad = spark.createDataFrame([(1, "x", 1.0, 1.0, 1.0, 1.0, 1.0)], "ID bigint, Date string, X1 double, X2 double, X3 double, X4 double, X5 double")
    with pytest.raises(SchemaError):
        ingest_unlabelled(bad)
