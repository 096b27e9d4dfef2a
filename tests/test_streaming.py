"""Streams: every message exactly once whatever the batch size, replays, and stream = batch scores."""

import os
import tempfile

from pyspark.sql import functions as F

from txnscore.functions.messages import json_decode, message_schema
from txnscore.plans import reports, streams
from txnscore.sources.tables import read_table
from txnscore.sources.topic import read_message_files_stream
from txnscore.streaming.microbatch import run_microbatch, run_to_end, write_batch_folder
from txnscore.streaming.scoring import score_messages, start_scoring


def message_files(spark, folder, parts):
    """The message table cut into several files, oldest first, as a topic folder."""
    out = tempfile.mkdtemp(prefix="topic-")
    msgs = read_table(spark, folder, "txn_messages")
    (msgs.repartitionByRange(parts, "offset", "partition").sortWithinPartitions("offset")
     .write.mode("overwrite").parquet(os.path.join(out, "messages")))
    return os.path.join(out, "messages"), msgs


def test_microbatch_union_equals_batch_decode(spark, medium):
    topic, msgs = message_files(spark, medium, 4)
    schema = message_schema(reports.frozen_pipeline(spark, medium).message_fields())
    want = json_decode(msgs, schema, keep=("partition", "offset")).select("partition", "offset", "TransactionID", "TransactionAmt")
    for files_per_batch in (1, 3):
        out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
        seen = []

        def transform(b):
            return json_decode(b, schema, keep=("partition", "offset")).select(
                "partition", "offset", "TransactionID", "TransactionAmt")

        def write(df, batch_id, _w=write_batch_folder(out)):
            seen.append(batch_id)
            _w(df, batch_id)

        q = run_microbatch(read_message_files_stream(spark, topic, max_files_per_trigger=files_per_batch),
                           transform, write, ck)
        run_to_end(q, 600)
        got = spark.read.parquet(out).select("partition", "offset", "TransactionID", "TransactionAmt")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert len(seen) == (4 + files_per_batch - 1) // files_per_batch
        # a restart from the same checkpoint finds nothing new and writes nothing
        q = run_microbatch(read_message_files_stream(spark, topic, max_files_per_trigger=files_per_batch),
                           transform, write, ck)
        run_to_end(q, 600)
        assert len(seen) == (4 + files_per_batch - 1) // files_per_batch


def test_small_files_share_a_micro_batch(spark, small):
    folder, (topic, msgs) = tempfile.mkdtemp(), message_files(spark, small, 4)
    for table in ("feature_spec", "category_codes", "gbt_nodes"):
        os.symlink(os.path.join(small, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    os.symlink(topic, os.path.join(folder, "txn_messages.parquet"))
    for files_per_batch, batches in ((None, 1), (1, 4)):
        out = os.path.join(tempfile.mkdtemp(), "out")
        assert streams.stream_microbatch(spark, folder, output=out, **({"files_per_batch": files_per_batch} if files_per_batch else {})).count() == msgs.count()
        assert len([name for name in os.listdir(out) if name.startswith("batch_id=")]) == batches


def test_replayed_batch_replaces_its_output(spark):
    out = tempfile.mkdtemp()
    w = write_batch_folder(out)
    df = spark.range(5).withColumnRenamed("id", "x")
    w(df, 3)
    w(df, 3)
    assert spark.read.parquet(out).count() == 5


def test_empty_batches_write_nothing(spark):
    folder = tempfile.mkdtemp()
    empty = os.path.join(folder, "empty")
    spark.createDataFrame([], "key string, value binary, topic string, partition int, offset bigint, timestamp timestamp") \
        .write.parquet(empty)
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    calls = []
    q = run_microbatch(read_message_files_stream(spark, empty), lambda b: b,
                       lambda d, i: calls.append(i), ck)
    run_to_end(q, 600)
    assert calls == []


def test_stream_scores_equal_batch_scores(spark, medium):
    topic, msgs = message_files(spark, medium, 3)
    pipe = reports.frozen_pipeline(spark, medium)
    out, bad, ck = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    q = start_scoring(read_message_files_stream(spark, topic, max_files_per_trigger=1), pipe, out, ck,
                      quarantine=bad, preview_rows=0, keep=("partition", "offset"))
    run_to_end(q, 900)
    streamed = spark.read.parquet(out).drop("batch_id")
    batch = score_messages(msgs, pipe, keep=("partition", "offset"))
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), ["partition", "offset"])
    assert joined.count() == batch.count()
    assert joined.where(F.abs(F.col("s.probability")[1] - F.col("b.probability")[1]) > 1e-12).count() == 0
    n_bad = spark.read.parquet(bad).count()
    assert n_bad + batch.count() == msgs.count()


def test_stream_jobs_read_a_table_of_part_files_and_restart(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("feature_spec", "category_codes", "gbt_nodes"):
        read_table(spark, small, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    table, msgs = os.path.join(folder, "txn_messages.parquet"), read_table(spark, small, "txn_messages")
    first, later = msgs.where("offset % 2 = 0"), msgs.where("offset % 2 = 1")
    first.repartition(3).write.parquet(table)
    assert streams.topic_read(spark, folder).exceptAll(first.select("key", "value", "topic", "partition", "offset", "timestamp")).count() == 0
    places = {"checkpoint": tempfile.mkdtemp(), "output": tempfile.mkdtemp()}
    assert streams.stream_microbatch(spark, folder, **places).count() == first.count()
    later.repartition(2).write.mode("append").parquet(table)
    both = streams.stream_microbatch(spark, folder, **places)
    assert sorted(map(tuple, both.select("partition", "offset").collect())) == sorted(map(tuple, msgs.select("partition", "offset").collect()))


def test_one_message_file_is_worked_on_by_many_tasks(spark, small):
    topic, msgs = message_files(spark, small, 1)
    out, parts = tempfile.mkdtemp(), []

    def transform(batch):
        parts.append(batch.rdd.getNumPartitions())
        return batch.select("partition", "offset")

    run_to_end(run_microbatch(read_message_files_stream(spark, topic), transform, write_batch_folder(out), tempfile.mkdtemp()), 600)
    assert parts == [spark.sparkContext.defaultParallelism]
    assert spark.read.parquet(out).count() == msgs.count()
