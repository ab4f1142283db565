"""How far the values of one table lie from those of another, field by field.

The drift of a field is the largest gap between the two cumulative
distributions (the Kolmogorov-Smirnov distance), exact over all values.  Equal
values are counted first; the distinct ones are dealt out by range, counted up
inside each range, and shifted by the totals of the ranges below, so no task
sees all values of a field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialise


def _melted(table: DataFrame, fields: Sequence[str], side: str) -> DataFrame:
    def value(field: str) -> Column:
        number = F.col(field).cast("double")
        # Adding zero makes -0.0 equal to 0.0.
        return F.when(~F.isnan(number), number + 0.0)

    cells = F.array(*(F.struct(F.lit(f).alias("field"), value(f).alias("value")) for f in fields))
    return table.select(F.inline(cells)).withColumn("in_first", F.lit(side == "first").cast("int"))


def value_counts(first: DataFrame, second: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, value, first, second): rows of each table with that value; null stands for null and NaN."""
    both = _melted(first, fields, "first").unionByName(_melted(second, fields, "second"))
    return both.groupBy("field", "value").agg(F.sum("in_first").alias("first"), F.sum(1 - F.col("in_first")).alias("second"))


def largest_gaps(counts: DataFrame) -> DataFrame:
    """(field, drift) from value counts; null where one of the tables has no value."""
    present = counts.where("value is not null").repartitionByRange("field", "value")
    ranged = materialise(present.withColumn("range", F.spark_partition_id()))
    totals = ranged.groupBy("field", "range").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    below = Window.partitionBy("field").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("field")
    offsets = totals.select(
        "field",
        "range",
        *(F.coalesce(F.sum(t).over(below), F.lit(0)).alias(f"{t}_below") for t in ("first", "second")),
        *(F.sum(t).over(whole).alias(f"{t}_all") for t in ("first", "second")),
    )
    upto = Window.partitionBy("field", "range").orderBy("value")
    counted = ranged.select("field", "range", *(F.sum(t).over(upto).alias(t) for t in ("first", "second")))

    def share(table: str) -> Column:
        return F.try_divide((F.col(f"{table}_below") + F.col(table)).cast("double"), F.col(f"{table}_all").cast("double"))

    return counted.join(offsets, ["field", "range"]).groupBy("field").agg(F.max(F.abs(share("first") - share("second"))).alias("drift"))


def compare_distributions(train: DataFrame, test: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per field: values present, share of missing ones (null for an empty table) and drift."""
    counts = materialise(value_counts(train, test, fields))
    missing = F.col("value").isNull()
    per_field = counts.groupBy("field").agg(
        *(F.sum(F.when(~missing, F.col(c)).otherwise(0)).alias(f"n_{t}") for t, c in (("train", "first"), ("test", "second"))),
        *(F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"m_{t}") for t, c in (("train", "first"), ("test", "second"))),
    )
    names = train.sparkSession.createDataFrame([(f,) for f in fields], "field string")

    def missing_share(table: str) -> Column:
        absent = F.col(f"m_{table}").cast("double")
        return F.try_divide(absent, absent + F.col(f"n_{table}")).alias(f"missing_{table}")

    joined = names.join(per_field, "field", "left").join(largest_gaps(counts), "field", "left")
    present = [F.coalesce(f"n_{t}", F.lit(0)).cast("bigint").alias(f"n_{t}") for t in ("train", "test")]
    return joined.select("field", *present, missing_share("train"), missing_share("test"), "drift")
