"""Message jobs over a data folder: decode, encode, and the scoring stream.

The scoring topic is read as a file stream of the folder's message table
(``txn_messages.parquet``), which has the columns a Kafka source returns.
Outputs and checkpoints go to fresh folders under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnscore import KEY
from txnscore.functions.messages import json_decode as decode_payload
from txnscore.functions.messages import message_schema
from txnscore.operators.encoding import string_index_per_batch as encode_per_batch
from txnscore.plans.reports import frozen_pipeline
from txnscore.scratch import new_folder
from txnscore.sources import tables
from txnscore.sources.topic import from_end, read_message_files_stream
from txnscore.streaming.microbatch import run_microbatch, run_to_end, write_batch_folder
from txnscore.streaming.scoring import decode_messages, good_messages, start_scoring

MESSAGE_FILE = f"{tables.MESSAGES}.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.MESSAGES)


def message_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The message table as a stream, whether it is one file or a folder of part files.

    Without ``files_per_batch``, micro-batches are cut by size, so that a backlog of many small
    files does not pay the fixed cost of a micro-batch for each of them.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, tables.MESSAGES))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_message_files_stream(spark, path.toString(), max_files_per_trigger=files_per_batch)
    return read_message_files_stream(spark, data_dir, file_pattern=MESSAGE_FILE, max_files_per_trigger=files_per_batch)


def written(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """What a stream has written to ``folder``; no rows if there was nothing to write."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed against the saved message schema, with its position."""
    pipe = frozen_pipeline(spark, data_dir)
    schema = message_schema(pipe.message_fields())
    return decode_payload(messages(spark, data_dir), schema, keep=("partition", "offset"))


def apply_saved_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages with every missing feature filled from the saved pipeline."""
    pipe = frozen_pipeline(spark, data_dir)
    decoded = good_messages(decode_messages(messages(spark, data_dir), pipe, keep=("partition", "offset")))
    filled = pipe.fill(decoded)
    return filled.select("partition", "offset", KEY, *pipe.feature_names())


def apply_saved_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages with string features as their saved codes."""
    pipe = frozen_pipeline(spark, data_dir)
    decoded = good_messages(decode_messages(messages(spark, data_dir), pipe, keep=("partition", "offset")))
    coded = pipe.encode(pipe.fill(decoded))
    strings = pipe.string_features()
    return coded.select("partition", "offset", KEY, *[F.col(c).cast("double").alias(c) for c in strings])


def string_index_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with string fields coded by vocabularies refitted within each partition."""
    pipe = frozen_pipeline(spark, data_dir)
    fields = pipe.message_fields()
    schema = message_schema(fields)
    decoded = decode_payload(messages(spark, data_dir), schema, keep=("topic", "partition", "offset"))
    strings = [n for n, t in fields if t == "string"]
    coded = encode_per_batch(decoded, "partition", strings, ["topic", "partition", "offset"])
    return coded.select("partition", "offset", KEY, *[F.col(c).cast("double").alias(c) for c in strings])


def topic_read(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, starting: str = "earliest",
               checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Every message of the topic read as a stream, through an exactly-once file sink.

    ``starting`` is ``earliest`` or ``latest``, which leaves out the messages that are there
    when the stream first starts. With the ``checkpoint`` and ``output`` of an earlier run, the
    stream goes on where that run ended.
    """
    out, ck = output or new_folder(spark, "topic-read"), checkpoint or new_folder(spark, "topic-read-ck")
    stream = message_stream(spark, data_dir, files_per_batch)
    if starting == "latest":
        stream = from_end(stream, messages(spark, data_dir), f"{ck.rstrip('/')}-start")
    elif starting != "earliest":
        raise ValueError(f"starting is earliest or latest, not {starting!r}")
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return written(spark, out, "key string, value binary, topic string, partition int, offset bigint, timestamp timestamp")


def stream_microbatch(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                      trigger: str = "available_now", checkpoint: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Decode each micro-batch to four columns and write it to its own batch folder.

    With the ``checkpoint`` and ``output`` of an earlier run, the stream goes on where
    that run ended, and the result holds the batches of both.
    """
    pipe = frozen_pipeline(spark, data_dir)
    schema = message_schema(pipe.message_fields())
    out = output or new_folder(spark, "microbatch")

    def transform(batch: DataFrame) -> DataFrame:
        return decode_payload(batch, schema, keep=("partition", "offset")).select(
            "partition", "offset", KEY, "TransactionAmt"
        )

    q = run_microbatch(message_stream(spark, data_dir, files_per_batch), transform, write_batch_folder(out),
                       checkpoint or new_folder(spark, "microbatch-ck"), trigger)
    run_to_end(q)
    return written(spark, out, f"partition int, offset bigint, {KEY} bigint, TransactionAmt double")


def stream_score_job(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score the topic with the saved pipeline into prediction-table batches, and read them back."""
    pipe = frozen_pipeline(spark, data_dir)
    out, bad = new_folder(spark, "predictions"), new_folder(spark, "quarantine")
    q = start_scoring(message_stream(spark, data_dir, files_per_batch), pipe, out,
                      new_folder(spark, "predictions-ck"), quarantine=bad, preview_rows=0)
    run_to_end(q)
    return written(spark, out, pipe.sink_schema()).drop("batch_id")


def stream_preview(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The first twenty scored rows of each micro-batch, in key order, as shown while the stream runs."""
    pipe = frozen_pipeline(spark, data_dir)
    out, previews = new_folder(spark, "predictions"), new_folder(spark, "previews")

    def keep_preview(rows: DataFrame, batch_id: int) -> None:
        rows.show(20, truncate=40)
        rows.write.mode("overwrite").parquet(f"{previews}/batch_id={batch_id}")

    q = start_scoring(message_stream(spark, data_dir, files_per_batch), pipe, out,
                      new_folder(spark, "predictions-ck"), preview_rows=20, preview_sink=keep_preview)
    run_to_end(q)
    return written(spark, previews, f"batch_id int, {KEY} bigint, prediction double, p_fraud double")
