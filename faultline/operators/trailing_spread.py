"""Standard deviation of all readings of the calendar days before each day.

Readings are first reduced to one row per day: count, mean and sum of squared
deviations of each log.  These merge exactly, so a day's trailing spread comes
from at most as many rows as the window has days, whatever the number of
readings, and no window runs over all days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialise


def _moments(log: str) -> Column:
    count = F.count(log)
    # Equal values have their own value as mean, not one that is off by rounding.
    mean = F.when(F.min(log) == F.max(log), F.min(log)).otherwise(F.avg(log))
    return F.struct(count.alias("n"), mean.alias("mean"), (F.var_pop(log) * count).alias("squares")).alias(log)


def _merged(days: Column) -> Column:
    """Count, mean and squared deviations of several days together."""

    def add(total: Column, day: Column) -> Column:
        n = total["n"] + day["n"]
        gap = day["mean"] - total["mean"]
        return F.when(day["n"] == 0, total).otherwise(
            F.struct(
                n.alias("n"),
                (total["mean"] + gap * day["n"] / n).alias("mean"),
                (total["squares"] + day["squares"] + gap * gap * total["n"] * day["n"] / n).alias("squares"),
            )
        )

    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(days, none, add)


def trailing_reading_std(pooled: DataFrame, days: int = 7, sensors: Sequence[str] = ("X3", "X4")) -> DataFrame:
    """(day, n7_X3, std7_X3, ...): readings with a value in the `days` calendar days before, and their sample deviation.

    `pooled` has Date and log_X columns.  One row per day with readings; the
    day itself doesn't count.  Fewer than two values give a null deviation.
    """
    logs = [f"log_{s}" for s in sensors]
    dated = pooled.where(F.col("Date").isNotNull())
    per_day = materialise(dated.groupBy(F.to_date("Date").alias("day")).agg(*map(_moments, logs)))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    before = per_day.select(later, F.struct(F.col("day").alias("source"), *logs).alias("moments"))
    joined = per_day.select("day").join(before.groupBy("day").agg(F.array_sort(F.collect_list("moments")).alias("before")), "day", "left")
    columns = []
    for sensor, log in zip(sensors, logs):
        total = _merged(F.col("before")[log])
        count = F.coalesce(total["n"], F.lit(0)).alias(f"n{days}_{sensor}")
        spread = F.when(total["n"] > 1, F.sqrt(total["squares"] / (total["n"] - 1))).alias(f"std{days}_{sensor}")
        columns += [count, spread]
    return joined.select("day", *columns)
