"""Streams take many small files together."""

from pyspark.sql import functions as F

from faultline.streaming import jobs as stream_jobs


def test_many_small_files_are_one_micro_batch(spark, tmp_path):
    columns = "ID bigint, Date bigint, X1 double, X2 double, X3 double, X4 double, X5 double, target string"
    rows = [(i, 86_400_000 * (i % 3), 1.0, 1.0, 1.0, 1.0, 1.0, str(int(i % 4 == 0))) for i in range(24)]
    spark.createDataFrame(rows, columns).repartition(12).write.parquet(f"{tmp_path}/train_readings.parquet")
    counts = stream_jobs.stream_anomaly_counts(spark, str(tmp_path))
    assert counts.agg(F.sum("n"), F.sum("anomalies")).first()[:] == (24, 6)
    written = {f.split("batch=")[1].split("/")[0] for f in counts.inputFiles()}
    assert written == {"0"}
