"""From raw documents to sharded training data, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last return the columns of ``documents``; the last adds each
document's ``shard``.  ``run`` writes every stage's result to the shared
folder and reads it back for the next, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import decontaminate, language, mixing, near_duplicates, sharding
from tablewright.session import run_folder
from tablewright.sources.tables import table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in which no language is found."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharding.with_shards(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark text", drop_benchmark_text),
    ("mix to weights", mix_to_weights),
    ("assign to shards", assign_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
