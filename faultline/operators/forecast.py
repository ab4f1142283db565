"""Forecasting fault days from the sensor statistics of the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.daily import TRAILING_WINDOWS, daily_stats, trailing_features
from faultline.session import materialise

TRAILING_COLUMNS = [
    *(f"r{n}_{s}_{a}" for n in TRAILING_WINDOWS for a in ("max", "mean", "std") for s in ("X3", "X4")),
    "X3_spike_ratio", "X4_spike_ratio",
]


def days_with_history(pooled: DataFrame) -> DataFrame:
    """(day, trailing columns) of every day with readings and of the day after the last; null and infinite values are 0."""
    daily = materialise(daily_stats(pooled, grain="day"))
    following = daily.agg(F.date_add(F.max("day"), 1).alias("day")).where("day is not null")
    known = trailing_features(daily.unionByName(following, allowMissingColumns=True), key="day")

    def finite(name: str) -> Column:
        return F.when(F.abs(name) < float("inf"), F.col(name)).otherwise(0.0).alias(name)

    return known.select("day", *map(finite, TRAILING_COLUMNS))


def fault_days(labelled: DataFrame) -> DataFrame:
    """(day, fault) of every day with labelled readings; a tenth of anomalies makes a fault day."""
    dated = labelled.where(F.col("Date").isNotNull()).groupBy(F.to_date("Date").alias("day"))
    return dated.agg((10 * F.sum("label") >= F.count(F.lit(1))).alias("fault"))


def _scaled(days: DataFrame, fitted: DataFrame) -> DataFrame:
    """Columns at mean 0 and deviation 1 over the fitted days; one that is constant there becomes 0."""
    stats = fitted.agg(*(f(c).alias(f"{n}_{c}") for c in TRAILING_COLUMNS for n, f in (("mean", F.avg), ("std", F.stddev_pop)))).first()
    scaled = {c: (F.col(c) - stats[f"mean_{c}"]) / stats[f"std_{c}"] if stats[f"std_{c}"] else F.lit(0.0) for c in TRAILING_COLUMNS}
    return VectorAssembler(inputCols=TRAILING_COLUMNS, outputCol="features").transform(days.withColumns(scaled))


def forecast_fault_days(pooled: DataFrame, labelled: DataFrame, test_days: int = 91, penalty: float = 0.005) -> DataFrame:
    """(day, probability, fault) of the days after the cutoff, `test_days` before the last labelled day.

    A logistic regression with a penalty on squared weights learns from the
    labelled days up to the cutoff.  Only earlier days' readings count for a
    day's probability.  `fault` is null on days without labels.
    """
    known = materialise(days_with_history(pooled).join(fault_days(labelled), "day", "left"))
    last: dt.date | None = known.where("fault is not null").agg(F.max("day")).first()[0]
    cutoff = F.lit(None if last is None else last - dt.timedelta(days=test_days)).cast("date")
    fitted, coming = known.where((F.col("day") <= cutoff) & F.col("fault").isNotNull()), known.where(F.col("day") > cutoff)
    kinds = {r["fault"] for r in fitted.select("fault").distinct().collect()}
    if len(kinds) < 2:
        return coming.select("day", F.lit(float(True in kinds)).alias("probability"), "fault")
    # The learner's penalty is half its parameter.
    learner = LogisticRegression(labelCol="label", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10)
    model = learner.fit(_scaled(fitted, fitted).withColumn("label", F.col("fault").cast("double")))
    scored = model.transform(_scaled(coming, fitted))
    return scored.select("day", F.get(vector_to_array("probability"), 1).alias("probability"), "fault")
