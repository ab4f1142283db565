"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns a
DataFrame; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import decontamination, jaccard, line_dedup, packing, toxicity
from faultline.llm.jobs import vocabulary
from faultline.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All documents whose id is not among the rejected; written first, so that their number decides the join."""
    return docs.join(Scratch(docs.sparkSession, "rejected").write(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, by a model learnt from the labelled ones."""
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    return _without(docs, toxicity.score(docs, model).where("score >= 0.5"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on ten sources or more, long ones on three or more; every document stays."""
    cleaned = line_dedup.remove_boilerplate(docs, min_sites=10, min_sites_long=3)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles keep the one with the smallest id."""
    return _without(docs, jaccard.link_documents(docs, words=5, percent=80).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold ten consecutive words of a benchmark item."""
    return _without(docs, decontamination.find_contamination(docs, _table(spark, folder, "benchmark"), window=10).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary(), end_id=2, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = _table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, folder))
    return docs
