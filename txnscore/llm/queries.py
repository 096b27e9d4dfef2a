"""The corpus operations over the standard tables of a data folder.

Each function takes a session and a folder of ``<table>.parquet`` and returns the
operation's whole result, with texts, spans and token ids reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import (
    class_model,
    decontaminate,
    html_text,
    license_scan,
    line_dedup,
    packing,
    pattern_packing,
    quality_rules,
    resampling,
    simhash,
    substring_dedup,
    whitening,
)
from txnscore.sources.tables import read_table


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without the passages that earlier documents hold."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in token sequences of full length."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    left = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_removed", "text")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under the word and class models."""
    return class_model.score_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its number of changed words."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licence_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.licence_report(license_scan.scan_licences(read_table(spark, data_dir, "documents")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn for it."""
    drawn = resampling.resample_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in few token sequences that cut long documents only."""
    pieces = pattern_packing.pack_whole_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading whitened components."""
    whitened = whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
