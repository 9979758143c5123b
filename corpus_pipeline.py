"""Turn raw documents into a sharded training corpus.

Junk goes first, then near copies, then documents that would give benchmark answers away. What is left is mixed
from its sources by weight and dealt into shards. Each stage works on all that its predecessor kept and is stored
before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import fingerprints, mixing, phrases, quality, sharding
from stockroom.llm.jobs import SHARDS, SOURCE_WEIGHTS, table
from stockroom.llm.words import count_words
from stockroom.session import stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids. These are few, so the planner can mostly send them to the texts."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, quality.judge(docs).filter("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return without(docs, fingerprints.near_duplicate_groups(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats benchmark passages."""
    return without(docs, phrases.find_contamination(docs, table(spark, sf_dir, "benchmark")).filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for; some repeat, some drop out."""
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-words")
    return mixing.draw_mix(docs, sized, SOURCE_WEIGHTS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot within it."""
    return sharding.shard_by_bytes(sharding.measured(docs), SHARDS).drop("text_key")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored as Parquet and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
