"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents kept so far and the folder of source tables. All but
the last return documents with the same columns. ``run`` writes every stage's result to the shared
work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.llm.decontaminate import drop_leaked
from drawlake.llm.quality_rules import keep_good
from drawlake.llm.sharding import assign_shards
from drawlake.llm.simhash import keep_one_each
from drawlake.llm.source_mix import mixed
from drawlake.llm.tables import stored

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are strewn with symbols."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that gives all sources equal weight."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mixed documents into contiguous shards of equal bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
