"""Message topics: a Kafka topic or a folder of message files.

A message table has the columns a Kafka source returns: ``key`` string,
``value`` binary, ``topic``, ``partition``, ``offset`` and ``timestamp``.
Files stand in for a topic where no broker is reachable; they are read as a
file stream with the same columns.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Message files that one micro-batch takes: enough to outweigh its fixed cost, and little for each task.
BATCH_BYTES = 128_000_000
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic, committed messages only, as raw messages."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("kafka.isolation.level", "read_committed")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(
        F.col("key").cast("string").alias("key"), "value", "topic", "partition", "offset", "timestamp"
    )


def read_message_files_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    latest_first: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a folder of message files, oldest files first unless ``latest_first``.

    ``file_pattern`` keeps only matching file names, so one table file of a
    mixed folder can be streamed. Files are only ever read whole, which plays
    the part of reading committed messages only. A micro-batch takes up to
    ``max_files_per_trigger`` files or, by default, about ``BATCH_BYTES`` of them.
    """
    reader = spark.readStream.format(file_format).schema(MESSAGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    reader = reader.option("latestFirst", "true" if latest_first else "false")
    return reader.load(folder).select(*[f.name for f in MESSAGE_SCHEMA.fields])


def from_end(stream: DataFrame, messages: DataFrame, position: str) -> DataFrame:
    """The stream's messages beyond those that ``messages`` holds when it first starts.

    The last offset of each topic partition is written to ``position`` once, and read from
    there after a restart, so that messages that came in between are not left out.
    """
    spark = stream.sparkSession
    ends = messages.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    ends.write.mode("ignore").parquet(position)
    known = F.broadcast(spark.read.parquet(position))  # one row per topic partition
    return stream.join(known, ["topic", "partition"], "left").where(F.col("offset") > F.coalesce("end", F.lit(-1))).select(stream.columns)


def _with_retries(action, retries: int, backoff_seconds: float):
    attempt = 0
    while True:
        try:
            return action()
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_seconds * attempt)


def publish(
    messages: DataFrame,
    target: str,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    retries: int = 3,
    backoff_seconds: float = 1.0,
    mode: str = "append",
) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic or to message files.

    With ``bootstrap_servers`` the rows go to the Kafka topic ``topic`` and
    each producer retries failed sends itself; a send that still fails fails
    the job, because sending everything again would repeat what has arrived.
    Otherwise ``target`` is a folder that receives Parquet message files; a failed
    write leaves no file, is retried as a whole, and raises after the last attempt.
    """
    out = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("binary").alias("value"))
    if bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic or target)
            .option("kafka.retries", str(retries))
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .save()
        )
    else:
        _with_retries(lambda: out.write.mode(mode).parquet(target), retries, backoff_seconds)
