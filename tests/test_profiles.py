"""Profiles of rows written out by hand."""

from faultline.operators.profiles import repeated_readings


def test_only_rows_of_repeated_ids_are_compared_in_full(spark):
    nan = float("nan")
    rows = [(1, 2.0, "0"), (2, nan, "1"), (2, nan, "1"), (3, None, "0"), (3, None, "1"), (3, None, "1"), (4, 1.0, None), (4, 2.0, None)]
    found = repeated_readings(spark.createDataFrame(rows, "ID bigint, X1 double, target string"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, 2, True, 1), (3, 3, False, 2), (4, 2, False, 0)]
    # Single readings leave by a join before whole rows are grouped.
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
