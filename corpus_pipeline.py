"""From raw documents to shards for training: the stages of the corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on; :func:`run` writes every result to shared storage before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.llm.decontamination import without_leaks
from statemood.llm.languages import fit_centroids, identify_language
from statemood.llm.mixing import mix_sources
from statemood.llm.near_duplicates import near_duplicates
from statemood.llm.scratch import saved
from statemood.llm.sharding import assign_shards


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those far from every language of the corpus."""
    model = fit_centroids(docs)
    return docs.where(identify_language(F.col("text"), model)["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = saved(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh the square root of their size."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    return assign_shards(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the documents with their shards."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
