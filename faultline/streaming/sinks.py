"""Streaming sources and restartable sinks.

* `table_stream` reads one table of a folder as a file stream.
* `append_to` runs a stream into a Parquet table through Spark's file sink,
  whose commit log makes every micro-batch land exactly once.
* `upsert_to` merges updated rows of a keyed aggregate into a table: each
  micro-batch is written under its own batch folder (rewritten, never
  doubled, when a batch is replayed after a restart), and readers take the
  newest row per key (merge on read).
* `merge_new_to` does the same for rows whose copies may be sent again.

All progress lives in checkpoint folders under spark.checkpoint.dir, so a
restarted stream neither skips nor repeats input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.session import stable_path

# Stored bytes of one micro-batch: enough work for a cluster's cores.
BATCH_BYTES = 1 << 30


def stream_location(spark: SparkSession, name: str, source_dir: str, variant: str = "") -> str:
    """Stable output folder of a named stream over one source folder.

    `variant` names what else the output depends on (its schema, a model),
    so a changed job starts a new table instead of resuming an old one.
    """
    tag = hashlib.sha1(f"{source_dir.rstrip('/')}|{variant}".encode()).hexdigest()[:12]
    return stable_path(spark, "streams", name, tag)


def table_stream(spark: SparkSession, base_dir: str, table: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """One Parquet table of a folder read as a stream (schema taken from the stored files).

    The table is a single file or a folder of part files; part files that
    arrive later are read by the next run.  A micro-batch takes files up to
    about `bytes_per_trigger`, so that their number follows the input's size
    and not how many files it lies in.
    """
    location = f"{base_dir.rstrip('/')}/{table}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(location).schema).option("maxBytesPerTrigger", bytes_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream.parquet(location)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def append_to(stream: DataFrame, path: str, name: str) -> None:
    """Run the stream over all available input into a Parquet table, exactly once."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{path}/data")
        .option("checkpointLocation", f"{path}/_progress")
        .queryName(name)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/data")


def upsert_to(stream: DataFrame, path: str, name: str) -> None:
    """Run an updating aggregate over all available input, merging batches into a table."""
    target = f"{path}/data"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{path}/_progress")
        .queryName(name)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def merge_new_to(stream: DataFrame, path: str, name: str, key: str) -> None:
    """Run the stream over all available input into a table that `read_merged` shows with one row per key.

    A micro-batch drops its own copies and `read_merged` those of earlier
    batches, so that no state holds every key ever seen.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates([key]).write.mode("overwrite").parquet(f"{path}/data/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{path}/_progress")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_merged(spark: SparkSession, path: str, key: str, schema: StructType) -> DataFrame:
    """One row per key, from whichever batch; rows of equal key are copies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/data")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{path}/data").select(schema.names)
    return rows if len(fs.listStatus(folder)) == 1 else rows.dropDuplicates([key])


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], schema: str) -> DataFrame:
    """The merged table: the newest row of every key."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/data")
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.createDataFrame([], schema)
    parts = spark.read.parquet(f"{path}/data")
    values = [c for c in columns if c not in keys]
    latest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)
