"""Ready-made jobs over a folder of tables: ``job(spark, data_dir)``.

Each applies one operator to the whole ``documents`` table, with ``labels`` or
``benchmark`` beside it where needed, and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (decontaminate, language_id, mixing, piece_codec, quality_model, quality_rules, sharding, simhash,
                          substring_dedup, suffix_dedup, token_counts)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with gapless positions inside each."""
    dealt = sharding.shard_documents(spark, _table(spark, data_dir, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, _table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten-word windows of the benchmark."""
    found = decontaminate.find_contamination(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it passes 4,096 tokens."""
    counted = token_counts.count_tokens(spark, _table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 takes from every document."""
    return mixing.mix_tokens(spark, _table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict on every document."""
    return quality_rules.apply_quality_rules(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def _fold(divisor: int, held: int):
    """Whether a document is held out: by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)) == held


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    scored = quality_model.score_quality(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(5, 0))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language_id.identify_languages(spark, _table(spark, data_dir, "documents"), _fold(4, 2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of 50 words from earlier ones."""
    return substring_dedup.remove_repeated_passages(spark, _table(spark, data_dir, "documents"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document inside 200-byte strings that occur elsewhere."""
    return suffix_dedup.remove_repeated_text(spark, _table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    found = piece_codec.decode_ids(piece_codec.encode_texts(_table(spark, data_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
