"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 8192


def number_rows(df: DataFrame, group: list[str], key: list[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each group, in an order fixed by the key columns.

    A group is cut into hash buckets of about ROWS_PER_BUCKET rows.  Rows are
    numbered inside their bucket and shifted by the sizes of the buckets
    before it, so a group that holds a third of the table is still spread
    over many tasks.  Group columns must not be null; the table is read
    three times, so an expensive one should be written first.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    keyed = df.withColumn("__bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    where = [*group, "__bucket"]
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before: Column = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before")
    offsets = keyed.groupBy(*where).count().select(*where, before)
    within = F.row_number().over(Window.partitionBy(*where).orderBy(*key)) - 1
    numbered = keyed.withColumn("__within", within).join(offsets, where)
    return numbered.withColumn(name, F.col("__before") + F.col("__within")).select(*df.columns, name)
