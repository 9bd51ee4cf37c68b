"""From raw documents to balanced training shards, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps; run()
writes every stage's result as Parquet below the cluster's checkpoint folder and hands the
written table to the next, so a lost executor never repeats more than one stage.

An empty table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.llm.decontamination import find_contamination
from gymlytics.llm.mixing import mix_sources
from gymlytics.llm.near_duplicates import near_duplicates
from gymlytics.llm.quality import judge_quality
from gymlytics.llm.sharding import shard_documents
from gymlytics.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the quality rules. Null and empty texts go; repeated rows are judged alike and stay."""
    return judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Rows are told apart by a key written with them, so documents without an id and different
    texts with the same id stay too.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items. Null and empty texts and repeated rows of clean ones stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, benchmark).where("not contaminated").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    Equal rows are taken alike, null texts cost nothing, and a null source is a source of its own.
    """
    return (mix_sources(docs).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it; null texts, rows without an id and repeated rows get theirs too."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
