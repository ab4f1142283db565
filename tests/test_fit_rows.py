"""Which labelled rows a fit sees."""

from pyspark.sql import functions as F

from faultline.operators.training import READING, bounded


def test_rows_are_chosen_without_their_features(spark):
    readings = spark.range(20_000).select(F.lit(0).alias("label"), F.lit(1).alias("fold"), F.xxhash64(F.col("id") % 10_000).alias(READING))
    frame = readings.withColumn("features", F.array(F.raise_error(F.lit("computed")).cast("double")))
    chosen = bounded(frame, 2_000).groupBy(READING).count().collect()
    assert 1_600 < len(chosen) < 2_400 and {r["count"] for r in chosen} == {2}
    assert bounded(frame, 20_000) is frame
