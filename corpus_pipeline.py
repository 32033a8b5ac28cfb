"""From raw documents to shards ready for training.

Five stages, each a function of (spark, docs, data_dir) over all rows the stage
before it kept. :func:`run` applies them to a folder's ``documents`` table and
writes each result as a Parquet table before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, mixing, quality_rules, sharding, simhash
from gridcast.session import run_name
from gridcast.sources.store import materialise


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.apply_quality_rules(spark, docs, labels, keep_rows=True).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every near-duplicate
    group. Documents without an id belong to no group and stay. If an id comes
    with several texts, the one with the least hash stays."""
    groups = simhash.near_duplicates(spark, docs)
    heads = groups.where("doc_id = component_id").select("doc_id").distinct()
    least = F.struct(F.xxhash64("text"), F.xxhash64(*docs.columns))
    kept = docs.join(heads, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), least).alias("row")).select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(spark, docs, benchmark).where(F.size("spans") > 0)
    hit = found.select(F.col("text_hash").alias("__hit")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["__hit"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mixing.mix_documents(spark, docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add shard and slot, in place of columns of these names."""
    dealt = sharding.shard_documents(spark, docs, shards=8, keep_rows=True)
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return dealt.select(*kept, "shard", "slot")


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, job = spark.read.parquet(f"{data_dir}/documents.parquet"), run_name("corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialise(spark, stage(spark, docs, data_dir), job, f"stage-{i}")
    return docs
