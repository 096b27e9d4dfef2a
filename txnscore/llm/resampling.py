"""Draw the documents that look most like a target text collection, by importance resampling.

Words are hashed into buckets. How much more often a bucket occurs in the target
than in the documents gives its gain, and a document's weight is its mean gain.
Adding Gumbel noise to the weights and keeping the highest scores samples
documents without replacement in proportion to the exponent of their weight.

The cutoff is not found by sorting all scores: a quantile sketch brackets it, exact
counts outside the bracket prove that it lies inside or widen the bracket, and only
the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.ranking import rank_rows
from txnscore.scratch import new_folder

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
UNITS = 1000  # steps per unit of a natural logarithm, as weights and scores are whole numbers
SKETCH_ACCURACY = 10_000
# Every byte but digits, letters in lower case and bytes of non-ASCII characters separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# A worker's memory of hashed features; it only saves time and is emptied when full.
CACHE_FEATURES = 1_000_000


class Buckets(dict):
    """The bucket of each feature, hashed at first use."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHE_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.n
        return bucket

    def of(self, text: bytes | None, longest_run: int) -> tuple[int, np.ndarray]:
        """The number of words of a text, and the bucket of every run of up to ``longest_run`` words."""
        words = (text or b"").translate(WORD_BYTES).split()
        features = list(words)
        for n in range(2, longest_run + 1):
            features += map(b" ".join, zip(*(words[i:] for i in range(n))))
        return len(words), np.fromiter(map(self.__getitem__, features), "int64", len(features))


def bucket_counts(texts: DataFrame, n_buckets: int, longest_run: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = Buckets(n_buckets), np.zeros(n_buckets, "int64")
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(buckets.of(text.as_py(), longest_run)[1], minlength=n_buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(n_buckets, "int64")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each bucket's share in the target to its share in the source, in whole steps."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(UNITS * math.log(r)) for r in ratios], "int64")


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(len(gains))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, found = buckets.of(text.as_py(), longest_run)
                rows.append((n_words, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            columns = np.array(rows, "int64").reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def score_column(seed: int):
    """Weight plus Gumbel noise that depends on the seed and doc_id alone; a null id counts as an empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.col("weight") + F.floor(-float(UNITS) * F.log(-F.log(uniform)))


def cutoff(scores: DataFrame, n_rows: int, n_drawn: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int | None]:
    """score and doc_id of the ``n_drawn``-th of ``n_rows`` rows, by falling score and rising doc_id."""
    share = 1 - n_drawn / n_rows
    margin = 2 / accuracy
    while True:
        # Beyond its ends the sketch has nothing to say, so the bracket is open there.
        ends = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy).alias("q")).first()["q"]
        low, high = (low if ends[0] > 0 else None), (high if ends[1] < 1 else None)
        above = F.col("score") > high if high is not None else F.lit(False)
        below = F.col("score") < low if low is not None else F.lit(False)
        outside = scores.agg(F.count_if(above).alias("above"), F.count_if(below).alias("below")).first()
        if outside["above"] < n_drawn <= n_rows - outside["below"]:
            break
        margin *= 4
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    inside = rank_rows(scores.where(~above & ~below).select("score", "doc_id"), order)
    last = inside.where(F.col("rank") == n_drawn - outside["above"] - 1).first()
    return last["score"], last["doc_id"]


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    n_buckets: int = BUCKETS,
    longest_run: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Every document with its weight, its score and, if drawn, its rank.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored. Of
    the documents with at least ``min_words`` words, ``percent`` percent are drawn,
    rounded down. Ties go to the smaller doc_id, missing ids last. A null text has no
    words, and weight 0. Repeated rows are separate documents: they have equal scores,
    and if the cutoff falls between them, any of them are drawn. An empty target gives
    every bucket its smoothed share; without documents there are no rows.

    Returns doc_id, n_words, n_features, weight, score and rank (from 1; null if not drawn).
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest_run), bucket_counts(target, n_buckets, longest_run))
    folder = new_folder(spark, "document-scores")
    weigh_documents(docs, gains, longest_run).withColumn("score", score_column(seed)).write.parquet(folder)
    scored = spark.read.parquet(folder)

    long_enough = F.col("n_words") >= min_words
    n_rows = scored.where(long_enough).count()
    n_drawn = n_rows * percent // 100
    if not n_drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = cutoff(scored.where(long_enough), n_rows, n_drawn)
    tied = F.col("score") == score
    if doc_id is not None:
        tied &= F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    drawn = long_enough & ((F.col("score") > score) | tied)
    ranked = rank_rows(scored.where(drawn), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    # Rows equal to the last one drawn can exceed the number to draw.
    rank = F.when(F.col("rank") < n_drawn, F.col("rank") + 1)
    return ranked.withColumn("rank", rank).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
