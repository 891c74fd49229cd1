"""From raw documents to a shuffled training corpus, stage by stage.

Each stage takes all documents that the one before kept, is written as Parquet to the shared checkpoint folder, and is read again
by the next. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.llm.common import read_table, written
from formcast.llm.decontamination import drop_contaminated
from formcast.llm.mixing import mixed_documents
from formcast.llm.quality import drop_low_quality
from formcast.llm.sharding import shuffle_into_shards
from formcast.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, root, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents so that sources come to their target weights."""
    return mixed_documents(docs, (5, 2, 1), share=1.5, epochs=2)


def deal_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal size; adds shard and slot."""
    return shuffle_into_shards(docs, 16)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
