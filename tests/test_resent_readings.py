"""A table that merges readings sent again."""

from pyspark.sql import functions as F

from faultline.streaming import sinks


def test_resent_readings_of_later_batches_are_merged_without_state(spark, tmp_path):
    source, path = f"{tmp_path}/in", f"{tmp_path}/out"
    schema = spark.range(1).select("id", F.lit(1.0).alias("x")).schema
    for ids in ((0, 6), (4, 9)):
        rows = spark.range(*ids).select("id", F.col("id").cast("double").alias("x"))
        rows.union(rows).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        sinks.merge_new_to(stream, path, "merged", "id")
    found = sinks.read_merged(spark, path, "id", schema).collect()
    assert sorted(map(tuple, found)) == [(k, float(k)) for k in range(9)]
    assert not (tmp_path / "out/_progress/state").exists()
