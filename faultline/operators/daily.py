"""Daily sensor statistics, trailing-date windows and row deviations.

Plan shape, chosen for skewed dates (one date may hold a large share of all
readings):

* `daily_stats` is a `groupBy(date)` whose partial aggregation runs before
  the shuffle, so every map task sends at most one row per date and a hot
  date costs no more than any other.
* The trailing windows run on the daily table, one row per observed date.
  Stored dates may carry a time of day, so that table grows with the data:
  its dates are numbered day by day and cut into chunks, each holding a copy
  of the dates just before it, and every window is confined to a chunk.
* `attach_daily` leaves the choice of join to the planner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from faultline.functions.columns import clipped_log
from faultline.session import materialise

TRAILING_WINDOWS = (3, 7, 14)
SPIKE_EPSILON = 1e-6
# Observed dates one window task handles.
DATES_PER_CHUNK = 100_000


def pool_readings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack clean train and test readings as (source, ID, Date, log_X1..log_X5).

    Every row is kept: copies, null dates and invalid labels alike.
    """

    def logs(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "ID",
            "Date",
            *[clipped_log(f"X{i}").alias(f"log_X{i}") for i in range(1, 6)],
        )

    return logs(train, "train").unionByName(logs(test, "test"))


def _grain_column(grain: str, ts_col: str) -> tuple[Column, str]:
    if grain == "exact":
        return F.col(ts_col), ts_col
    if grain == "day":
        return F.to_date(F.col(ts_col)), "day"
    raise ValueError("grain must be 'exact' or 'day'")


def daily_stats(pooled: DataFrame, grain: str = "exact", ts_col: str = "Date", series: Sequence[str] = ()) -> DataFrame:
    """Per date: max, mean and sample std of the X3/X4 logs, std of X1/X2, count.

    grain="exact" groups by the stored timestamp; grain="day" by its UTC
    calendar day.  Null dates form no group.  A date with fewer than two
    X3 (X4) values gets std 0; the X1/X2 stds stay null then.
    """
    key, key_name = _grain_column(grain, ts_col)
    return (
        pooled.where(F.col(ts_col).isNotNull())
        .groupBy(*series, key.alias(key_name))
        .agg(
            F.max("log_X3").alias("d_X3_max"),
            F.max("log_X4").alias("d_X4_max"),
            F.avg("log_X3").alias("d_X3_mean"),
            F.avg("log_X4").alias("d_X4_mean"),
            F.coalesce(F.stddev_samp("log_X3"), F.lit(0.0)).alias("d_X3_std"),
            F.coalesce(F.stddev_samp("log_X4"), F.lit(0.0)).alias("d_X4_std"),
            F.stddev_samp("log_X1").alias("d_X1_std"),
            F.stddev_samp("log_X2").alias("d_X2_std"),
            F.count("log_X3").alias("d_n"),
        )
    )


def numbered_dates(daily: DataFrame, key: str = "Date", series: Sequence[str] = ()) -> DataFrame:
    """Adds seq, the place of each observed date in its series, from 1.

    Dates are ranked within their calendar day; only the counts per day, whose
    number depends on the time span alone, are summed in one ordered window.
    """
    # Stored, because the counts and the ranks both read it.
    rows = materialise(daily.withColumn("_day", F.to_date(key)))
    earlier = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = rows.groupBy(*series, "_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(*series, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*series, "_day").orderBy(key))
    numbered = rows.withColumn("_rank", rank).join(offsets, [*series, "_day"])
    return numbered.withColumn("seq", (F.col("_offset") + F.col("_rank")).cast("int")).drop("_day", "_rank", "_offset")


def with_trailing(
    daily: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    key: str = "Date",
    series: Sequence[str] = (),
    dates_per_chunk: int = DATES_PER_CHUNK,
) -> DataFrame:
    """Adds seq and window columns that look back at most `reach` observed dates.

    `columns` gets the ordered window.  Each chunk of dates is a partition of
    it and starts with copies of the `reach` dates before, dropped afterwards.
    """
    size = max(dates_per_chunk, reach)
    place = F.col("seq") - 1
    chunk = F.floor(place / size)
    own = F.struct(chunk.alias("_chunk"), F.lit(False).alias("_copy"))
    ahead = F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_copy"))
    chunks = F.array_compact(F.array(own, F.when(place % size >= size - reach, ahead)))
    rows = numbered_dates(daily, key, series).select("*", F.inline(chunks))
    window = Window.partitionBy(*series, "_chunk").orderBy(key)
    return rows.withColumns(columns(window)).where(~F.col("_copy")).drop("_chunk", "_copy")


def trailing_features(
    daily: DataFrame,
    key: str = "Date",
    windows: Sequence[int] = TRAILING_WINDOWS,
    series: Sequence[str] = (),
    dates_per_chunk: int = DATES_PER_CHUNK,
) -> DataFrame:
    """Trailing statistics over the previous w observed dates (current excluded).

    Frames count dates present, not calendar days; the first date gets
    nulls.  r{w}_X_max is the max of daily maxima, r{w}_X_mean the plain
    mean of daily means and r{w}_X_std the mean of daily stds.  The spike
    ratio divides the previous date's max by the mean of daily means over
    dates t-8..t-2, plus 1e-6; a zero divisor gives null.
    """

    def columns(w: WindowSpec) -> dict[str, Column]:
        cols: dict[str, Column] = {}
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            for s in ("X3", "X4"):
                cols[f"r{n}_{s}_max"] = F.max(f"d_{s}_max").over(frame)
                cols[f"r{n}_{s}_mean"] = F.avg(f"d_{s}_mean").over(frame)
                cols[f"r{n}_{s}_std"] = F.avg(f"d_{s}_std").over(frame)
        baseline = w.rowsBetween(-8, -2)
        for s in ("X3", "X4"):
            cols[f"{s}_spike_ratio"] = F.try_divide(
                F.lag(f"d_{s}_max", 1).over(w),
                F.avg(f"d_{s}_mean").over(baseline) + F.lit(SPIKE_EPSILON),
            )
        return cols

    return with_trailing(daily, columns, max(8, *windows), key, series, dates_per_chunk).drop("seq")


def daily_lag(
    daily: DataFrame, key: str = "Date", series: Sequence[str] = (), dates_per_chunk: int = DATES_PER_CHUNK
) -> DataFrame:
    """The previous observed date and its X3/X4 daily maxima and means."""
    previous = {f"prev_{key}": key, **{f"prev_{s}_{a}": f"d_{s}_{a}" for a in ("max", "mean") for s in ("X3", "X4")}}

    def columns(w: WindowSpec) -> dict[str, Column]:
        return {name: F.lag(source, 1).over(w) for name, source in previous.items()}

    return with_trailing(daily, columns, 1, key, series, dates_per_chunk).select(*series, key, *previous)


DAILY_STAT_COLUMNS = [
    "d_X3_max", "d_X4_max", "d_X3_mean", "d_X4_mean",
    "d_X3_std", "d_X4_std", "d_X1_std", "d_X2_std",
]

DAILY_FEATURE_TABLE_COLUMNS = [
    *DAILY_STAT_COLUMNS,
    *[f"r{n}_{s}_{a}" for n in TRAILING_WINDOWS for a in ("max", "mean", "std") for s in ("X3", "X4")],
    "X3_spike_ratio", "X4_spike_ratio",
]


def daily_feature_table(pooled: DataFrame, grain: str = "exact", series: Sequence[str] = ()) -> DataFrame:
    """Daily statistics plus trailing statistics and spike ratios, one row per date."""
    daily = daily_stats(pooled, grain=grain, series=series)
    key = "Date" if grain == "exact" else "day"
    return trailing_features(daily, key=key, series=series).select(*series, key, *DAILY_FEATURE_TABLE_COLUMNS)


def attach_daily(df: DataFrame, daily: DataFrame, key: str = "Date") -> DataFrame:
    """Left-join each reading to its date's row and add the deviation columns.

    X*_dev_from_daily_mean = log - daily mean; X*_dev_from_daily_max =
    daily max - log (the opposite sign).  Rows without a daily match (null
    dates) keep nulls; the row count never changes.  Write `daily`
    first, so that the planner knows its size when it picks the join.
    """
    joined = df.join(daily, on=key, how="left")
    return joined.withColumns(
        {
            "X3_dev_from_daily_mean": F.col("log_X3") - F.col("d_X3_mean"),
            "X4_dev_from_daily_mean": F.col("log_X4") - F.col("d_X4_mean"),
            "X3_dev_from_daily_max": F.col("d_X3_max") - F.col("log_X3"),
            "X4_dev_from_daily_max": F.col("d_X4_max") - F.col("log_X4"),
        }
    )


def date_sequence(pooled: DataFrame, key: str = "Date", dates_per_chunk: int = DATES_PER_CHUNK) -> DataFrame:
    """Observed dates in order: sequence number, whole days since the previous date, rows."""
    per_date = pooled.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    dated = with_trailing(per_date, lambda w: {"_previous": F.lag(key, 1).over(w)}, 1, key, (), dates_per_chunk)
    gap = F.expr(f"timestampdiff(DAY, _previous, {key})").cast("int")
    return dated.select(key, "seq", gap.alias("gap_days"), "n_rows")
