"""Daily statistics, trailing frames and deviations on a hand-sized table with date gaps."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from faultline.operators import daily as d
from faultline.sources.readings import clean_readings

SCHEMA = "ID bigint, Date bigint, X1 double, X2 double, X3 double, X4 double, X5 double"


def ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


# log_X3 values per date; gaps in the calendar are deliberate.
DAYS = {
    dt.date(2024, 1, 1): [0.0, 0.0],
    dt.date(2024, 1, 2): [0.0, 16.0],
    dt.date(2024, 1, 5): [2.0],
    dt.date(2024, 1, 6): [0.0, 1.0, 38.0],
    dt.date(2024, 1, 20): [0.0],
}


def pooled(spark, extra=()):
    rows, i = [], 0
    for day, logs in DAYS.items():
        for v in logs:
            i += 1
            rows.append((i, ms(day), 1.0, 5.46, math.exp(v), 1.0, 0.0))
    rows += list(extra)
    df = clean_readings(spark.createDataFrame(rows, SCHEMA), labelled=False)
    return d.pool_readings(df.limit(0), df)


def table(spark, extra=()):
    return {r["Date"].date(): r for r in d.daily_feature_table(pooled(spark, extra)).collect()}


def test_daily_and_trailing_values(spark):
    t = table(spark)
    first, second, third, fourth, last = (t[k] for k in sorted(t))
    assert first["d_X3_std"] == 0 and first["r3_X3_max"] is None and first["X3_spike_ratio"] is None
    assert second["d_X3_mean"] == pytest.approx(8) and second["d_X3_std"] == pytest.approx(11.313708, abs=1e-6)
    assert second["r3_X3_mean"] == pytest.approx(0) and second["X3_spike_ratio"] is None
    assert third["d_X3_std"] == 0 and third["r3_X3_max"] == pytest.approx(16)
    assert third["r3_X3_mean"] == pytest.approx(4) and third["r3_X3_std"] == pytest.approx(5.656854, abs=1e-6)
    assert third["X3_spike_ratio"] == pytest.approx(16 / 1e-6, rel=1e-9)
    assert fourth["r3_X3_mean"] == pytest.approx(10 / 3) and fourth["r3_X3_std"] == pytest.approx(3.771236, abs=1e-6)
    assert fourth["X3_spike_ratio"] == pytest.approx(2 / (4 + 1e-6), rel=1e-9)
    assert last["r3_X3_max"] == pytest.approx(38) and last["r3_X3_mean"] == pytest.approx(23 / 3)
    assert last["r3_X3_std"] == pytest.approx(10.990039, abs=1e-6) and last["r7_X3_mean"] == pytest.approx(5.75)
    assert last["X3_spike_ratio"] == pytest.approx(38 / (10 / 3 + 1e-6), rel=1e-9)


def test_null_date_changes_nothing(spark):
    base = table(spark)
    with_null = table(spark, [(99, None, 1.0, 5.46, math.exp(50.0), 1.0, 0.0)])
    assert base == with_null


def test_later_dates_never_change_earlier_rows(spark):
    base = table(spark)
    later = table(spark, [(99, ms(dt.date(2024, 2, 1)), 1.0, 5.46, math.exp(70.0), 1.0, 0.0)])
    for day, row in base.items():
        assert later[day] == row


def test_deviation_keeps_rows_and_signs(spark):
    p = pooled(spark, [(99, None, 1.0, 5.46, 1.0, 1.0, 0.0)])
    daily = d.daily_stats(p)
    out = d.attach_daily(p, daily)
    assert out.count() == p.count()
    row = out.where(F.col("ID") == 7).first()  # the reading of log 1 on 2024-01-06
    assert row["X3_dev_from_daily_mean"] == pytest.approx(-12) and row["X3_dev_from_daily_max"] == pytest.approx(37)
    assert out.where(F.col("X3_dev_from_daily_max") < 0).count() == 0
    assert out.where(F.col("ID") == 99).first()["d_X3_mean"] is None


def test_day_grain_merges_times_of_day(spark):
    extra = [(99, ms(dt.date(2024, 1, 5)) + 5_000_000, 1.0, 5.46, math.exp(4.0), 1.0, 0.0)]
    exact = d.daily_stats(pooled(spark, extra)).count()
    by_day = d.daily_stats(pooled(spark, extra), grain="day")
    assert exact == len(DAYS) + 1 and by_day.count() == len(DAYS)
    assert by_day.where(F.col("day") == dt.date(2024, 1, 5)).first()["d_n"] == 2


def test_date_sequence_counts_present_dates(spark):
    rows = d.date_sequence(pooled(spark)).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["gap_days"] for r in rows] == [None, 1, 3, 1, 14]
    assert [r["n_rows"] for r in rows] == [2, 2, 1, 3, 1]


def test_results_do_not_depend_on_partitioning(spark):
    from tests.compare import assert_same_rows
    from tests.conftest import sf_dir
    from faultline.plans import jobs

    readings = jobs.union_readings(spark, sf_dir("odd"))
    one = d.daily_feature_table(readings.coalesce(1)).collect()
    many = d.daily_feature_table(readings.repartition(13, "ID")).collect()
    assert_same_rows(one, many, list(one[0].asDict()), rel=1e-9)


def test_series_key_keeps_series_apart(spark):
    base = pooled(spark)
    two = base.withColumn("plant", F.lit("a")).unionByName(base.withColumn("plant", F.lit("b")).withColumn("log_X3", F.col("log_X3") + 1))
    table = {(r["plant"], r["Date"].date()): r for r in d.daily_feature_table(two, series=["plant"]).collect()}
    single = {r["Date"].date(): r for r in d.daily_feature_table(base).collect()}
    for day, row in single.items():
        assert table[("a", day)]["r3_X3_max"] == row["r3_X3_max"]
        if row["r3_X3_max"] is not None:
            assert table[("b", day)]["r3_X3_max"] == pytest.approx(row["r3_X3_max"] + 1)


def test_chunk_borders_change_no_trailing_value(spark):
    # 100 dates, several on some days, so that chunks of 15 end inside days.
    pooled = spark.range(300).select(
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, int(id % 100) * 7)").alias("Date"),
        *[(F.hash("id", F.lit(i)) % 50 / 7.0).alias(f"log_X{i}") for i in range(1, 6)],
    )
    stats = d.daily_stats(pooled)
    for build in (d.trailing_features, d.daily_lag):
        whole, cut = (build(stats, dates_per_chunk=n).orderBy("Date").collect() for n in (1000, 15))
        assert whole == cut and len(cut) == 100
    sequence = d.date_sequence(pooled, dates_per_chunk=15).orderBy("Date").collect()
    assert [r["seq"] for r in sequence] == list(range(1, 101))
    assert [r["gap_days"] for r in sequence] == [None] + [0] * 99
