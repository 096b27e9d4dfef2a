"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, what the stage before kept, and the data folder with
the labels and the benchmark. ``run`` writes every stage as Parquet, so that a later
stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import simhash
from txnscore.llm.decontaminate import drop_leaked_documents
from txnscore.llm.line_dedup import remove_repeated_lines
from txnscore.llm.packing import pack_documents
from txnscore.llm.quality_rules import keep_good_documents
from txnscore.llm.words import WHITESPACE
from txnscore.scratch import new_folder
from txnscore.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the base checks and the learned quality rules keep."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines seen earlier; one of which nothing is left was a copy and goes."""
    left = remove_repeated_lines(docs)
    some_words = F.length(F.regexp_replace("text", WHITESPACE, "")) > 0
    left = left.where((F.col("n_removed") == 0) | some_words)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; ids may repeat or be missing."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, cut into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
