"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint takes the majority of each bit over the hashes of a document's word
shingles. Two fingerprints within ``distance`` bits agree, in one of their
segments, up to a small radius; looking up the small Hamming ball of each segment
finds every such pair, and the whole distance is then verified. Linked documents
form components, named by their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.scratch import new_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [tuple(words)]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], ">u8")
    ones = np.zeros(BITS, "int64")
    for first in range(0, len(hashes), 4096):
        block = hashes[first : first + 4096].view("u1").reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype("int64"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id and fingerprint, one row per row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """Shift, mask and flip patterns of each segment.

    If all segments of two fingerprints differed in more than their radius, the
    whole distance would exceed ``distance``.
    """
    radius = distance // segments
    spare = distance - segments * radius
    width, out = BITS // segments, []
    for i in range(segments):
        bits = width if i < segments - 1 else BITS - width * (segments - 1)
        # The segments after the first spare + 1 may use one bit less.
        reach = radius if i <= spare else radius - 1
        flips = [sum(1 << b for b in c) for r in range(reach + 1) for c in combinations(range(bits), r)]
        out.append((width * i, (1 << bits) - 1, flips))
    return out


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = 2) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has a fingerprint column without repeats.
    """
    table, probes = [], []
    for i, (shift, mask, flips) in enumerate(segment_balls(distance, segments)):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit(mask))
        table.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        probes += [F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(f)).alias("value")) for f in flips]
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*probes)).alias("k")).select("a", "k.*")
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("k")).select("b", "k.*")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = left.join(right, ["segment", "value"]).where((F.col("a") < F.col("b")) & (differing <= distance))
    return found.select("a", "b").distinct()


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at most
    ``distance`` differing bits. A text that is null or has no words has fingerprint
    zero and is linked like any other. Copies share a fingerprint and are compared
    once. Rows with a repeated doc_id stay apart rows; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = linked_fingerprints(groups.select("fingerprint"), distance)
    classes = connected_components(groups.select(F.col("fingerprint").alias("node"), F.col("first_doc").alias("label")), links)
    classes = classes.select(F.col("node").alias("fingerprint"), F.col("label").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every component of near duplicates in ``docs`` (doc_id, text), with its columns unchanged.

    The row with the smallest doc_id stays, one without doc_id only if no other row of
    its component has one. Rows are told apart by a key of their own, so a doc_id may repeat.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "keyed-rows")
    # Written, so that a row has the same key whenever it is read.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    components = simhash_components(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = components.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)
