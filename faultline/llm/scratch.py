"""Intermediate tables in the shared checkpoint folder.

A job that reads an intermediate result more than once, or loops, writes it
as Parquet below `spark.checkpoint.dir` and reads it back.  That cuts the
lineage, and a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from faultline.session import checkpoint_dir


class Scratch:
    """A folder of its own for one run of a job; `drop` removes tables that are no longer needed.

    Tables that a returned (lazy) DataFrame still reads stay in the folder.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self._folder}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that `write` made."""
        made = next(path for known, path in self._paths if known is table)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
