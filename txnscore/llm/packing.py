"""Pack documents into fixed-length token sequences by concatenating and cutting.

Pass one tokenizes every document and writes its ids with the running position
inside its partition. The totals of the partitions, one row each, give every
partition its global offset. Pass two cuts the virtual concatenation into
windows: a document that crosses a boundary yields one piece per window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

SEQUENCE_LENGTH = 2048
END_ID = 1
# A worker's memory of encoded words; it only saves time and is emptied when full.
CACHE_WORDS = 1_000_000
ROWS_OUT = 1000


class WordEncoder(dict):
    """Little-endian 32-bit ids of white-space separated chunks, encoded at first use.

    Only for tokenizers that drop white space before they form tokens, so that no
    token crosses a chunk.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        self[chunk] = out = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Columns part, part_start, doc_id, doc_tokens, ids: each document's ids and its place in its partition."""

    names = ["part", "part_start", "doc_id", "doc_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position = TaskContext.get().partitionId(), 0
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(first, ROWS_OUT)
                ids = [encoder.encode(text.as_py() or "") + end for text in rows.column("text")]
                sizes = np.array([len(x) // 4 for x in ids], "int64")
                starts = position + np.cumsum(sizes) - sizes
                position += int(sizes.sum())
                parts = np.full(len(ids), part, "int32")
                yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(starts), rows.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary())], names=names)

    schema = "part int, part_start long, doc_id long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of documents placed in sequences of ``length`` tokens, without gaps.

    ``docs`` has doc_id and text; other columns are ignored. A null text is empty,
    and every document ends with ``end_id``, so each gives at least one piece.
    Repeated rows are packed as often as they occur. Only the last sequence can be
    shorter than ``length``. An empty table gives no pieces. The tokenizer must
    drop white space; its file defaults to word_bpe_49k.json in $TOKENIZER_DIR.

    Returns doc_id, start, length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset. The ids are read from a table that the first pass
    leaves in the session's checkpoint folder.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark, "tokens")
    encode_documents(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))

    # One row per partition of the first pass, so the broadcast is bounded by the number of tasks.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_offset") + F.col("part_start"))
    last = F.col("first") + F.col("doc_tokens") - 1
    windows = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    pieces = placed.withColumn("sequence_id", F.explode(windows))
    begin = F.greatest("first", F.col("sequence_id") * length)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * length)
    pieces = pieces.withColumn("start", begin - F.col("first")).withColumn("length", end - begin)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, int(start * 4 + 1), int(length * 4))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
    )
