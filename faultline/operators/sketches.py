"""Approximate profiles: quantiles, distinct counts and heavy dates.

Quantiles and distinct counts use Spark's mergeable sketches
(`percentile_approx`, HyperLogLog++ in `approx_count_distinct`), which are
built per partition and merged, so no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS, nan_to_null

SENSOR_QUANTILES = (0.01, 0.5, 0.99, 0.999)
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def sensor_quantiles(
    pooled_logs: DataFrame,
    sensors: Sequence[str] = SENSORS,
    qs: Sequence[float] = SENSOR_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """(sensor, q, value, n): approximate quantiles of each log column; n is exact."""
    aggs = []
    for s in sensors:
        c = F.col(f"log_{s}")
        aggs += [
            F.percentile_approx(c, list(qs), accuracy).alias(f"{s}__v"),
            F.count(c).alias(f"{s}__n"),
        ]
    wide = pooled_logs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("sensor"),
                F.lit(float(q)).alias("q"),
                F.col(f"{s}__v")[j].alias("value"),
                F.col(f"{s}__n").alias("n"),
            )
            for s in sensors
            for j, q in enumerate(qs)
        ]
    )
    return wide.select(F.inline(rows))


def daily_quantiles(pooled_logs: DataFrame, accuracy: int = 1_000, key: str = "Date") -> DataFrame:
    """Per date: approximate median and 99th percentile of the X3 and X4 logs, exact counts."""
    aggs = []
    for s in ("X3", "X4"):
        aggs += [F.percentile_approx(f"log_{s}", [0.5, 0.99], accuracy).alias(f"_{s}"), F.count(f"log_{s}").alias(f"n_{s}")]
    per_date = pooled_logs.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return per_date.select(
        key,
        F.col("_X3")[0].alias("p50_X3"),
        F.col("_X3")[1].alias("p99_X3"),
        F.col("_X4")[0].alias("p50_X4"),
        F.col("_X4")[1].alias("p99_X4"),
        "n_X3",
        "n_X4",
    )


def distinct_values(readings: DataFrame, sensors: Sequence[str] = SENSORS, rsd: float = 0.02) -> DataFrame:
    """(sensor, approx_distinct, n): HyperLogLog++ distinct count of each raw sensor, NaN excluded.

    rsd=0.02 puts a 5% relative error beyond 2.5 standard errors (about 1 run
    in 80) at less than half the cost of rsd=0.01.
    """
    aggs = []
    for s in sensors:
        c = nan_to_null(s)
        aggs += [F.approx_count_distinct(c, rsd).alias(f"{s}__d"), F.count(c).alias(f"{s}__n")]
    wide = readings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("sensor"), F.col(f"{s}__d").alias("approx_distinct"), F.col(f"{s}__n").alias("n"))
            for s in sensors
        ]
    )
    return wide.select(F.inline(rows))


def frequent_dates(readings: DataFrame, support: float = 0.02, key: str = "Date") -> DataFrame:
    """Dates holding at least `support` of all rows, with their row counts.

    Dates are a low-cardinality key, so per-date counting with partial
    aggregation is both exact and cheaper than a frequency sketch: every map
    task emits at most one row per date.
    """
    per_date = readings.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = readings.agg(F.count(F.lit(1))).scalar()
    return per_date.where(F.col(key).isNotNull() & (F.col("approx_rows") >= F.lit(support) * total)).select(key, "approx_rows")
