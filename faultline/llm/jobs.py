"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import decontamination, fill_middle, jaccard, line_dedup, packing, page_text, phrases, pii, secrets, sharding, toxicity, vectors
from faultline.llm.ranks import number_rows
from faultline.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on 40 shards (5 regions of 2 racks) by their id, and number each shard's rows.

    `grown_shard` is the place after one more shard joins in a region of its
    own: the old one, or the new shard.
    """
    tree = sharding.even_tree(regions=5, racks=2, shards=4)
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = Scratch(spark, "shards").write(sharding.assign_shards(sized, tree, sharding.with_new_region(tree)))
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, each document ended with token 2."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary(), end_id=2, capacity=1024)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand on ten sources or more, long ones on three or more."""
    return line_dedup.remove_boilerplate(_table(spark, folder, "documents"), min_sites=10, min_sites_long=3)


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles, directly or through others."""
    return jaccard.link_documents(_table(spark, folder, "documents"), words=4, percent=85)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of benchmark items, and a digest of the items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _counts_and_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each kind, a digest of these spans, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(of, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in all documents: counts by kind and every span in code points."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return _counts_and_digests(found, tuple(r.kind for r in secrets.BASE_RULES))


def find_document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in all documents: counts by kind and every span in code points."""
    return _counts_and_digests(pii.find_identifiers(_table(spark, folder, "documents")), pii.KINDS)


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors of equal label whose cosine is 0.98 or more, and keep one of each group."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model learnt from four fifths of the labels.

    `held_out` marks the ids whose labels the model never saw.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages and its length in code points."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most, with their counts."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), longest=4, least=30, covered_percent=80, top=2000)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents cut and rearranged for filling in the middle: lengths, and digests of the result and of the text rebuilt from it."""
    made = fill_middle.rearrange(_table(spark, folder, "documents"), seed=42, percent=50, percent_suffix_first=80)
    restored = fill_middle.restore(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
