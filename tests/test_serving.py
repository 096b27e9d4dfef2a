"""Stored predictions and served models: latest messages, restarts and failed saves."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from txnscore.operators.pipeline import ScoringPipeline
from txnscore.operators.prepare import join_identity
from txnscore.plans import reports, streams
from txnscore.plans.prepare import dedupe_and_join, raw_inputs
from txnscore.sources.keyed import compact, latest_rows, write_latest
from txnscore.sources.tables import read_table

MODEL_TABLES = ("feature_spec", "category_codes", "gbt_nodes")


def test_order_and_repeats_of_batches_do_not_matter(spark):
    pick, schema = random.Random(2), "k int, at int, v int"
    rows = [(pick.randint(0, 20), at, pick.randint(0, 99)) for at in range(200)]
    want = {k: (at, v) for k, at, v in rows}
    batches = [rows[i : i + 40] for i in range(0, 200, 40)]
    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1, 2, 2, 0]):
        table = tempfile.mkdtemp()
        write = write_latest(table, "k", ("at",))
        for b in order:
            write(spark.createDataFrame(batches[b], schema), b)
        assert {r["k"]: (r["at"], r["v"]) for r in latest_rows(spark, table, schema, "k", ("at",)).collect()} == want
    copy = os.path.join(tempfile.mkdtemp(), "copy")
    compact(spark, table, copy, schema, "k", ("at",))
    assert spark.read.parquet(copy).count() == len(want)
    assert latest_rows(spark, os.path.join(copy, "none"), schema, "k", ("at",)).count() == 0


def test_a_failed_save_leaves_the_model(spark, small):
    path, pipe = os.path.join(tempfile.mkdtemp(), "model"), reports.frozen_pipeline(spark, small)
    pipe.save(path)
    before = ScoringPipeline.load(spark, path).nodes.collect()
    broken = ScoringPipeline(pipe.spec.limit(3), pipe.codes, pipe.nodes.withColumn("leaf_value", F.raise_error(F.lit("lost")).cast("double")))
    with pytest.raises(Exception):
        broken.save(path)
    assert ScoringPipeline.load(spark, path).nodes.collect() == before
    with pytest.raises(FileExistsError):
        pipe.save(path, overwrite=False)
    fewer = ScoringPipeline(pipe.spec, pipe.codes, pipe.nodes.where("tree_id < 3"))
    fewer.save(path)
    assert {r["tree_id"] for r in ScoringPipeline.load(spark, path).nodes.collect()} == {0, 1, 2}


def test_topic_from_its_end_gives_later_messages_only(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    messages = read_table(spark, small, "txn_messages")
    table = os.path.join(folder, "txn_messages.parquet")
    messages.where("offset < 20").write.parquet(table)
    places = {"checkpoint": tempfile.mkdtemp(), "output": tempfile.mkdtemp()}
    assert streams.topic_read(spark, folder, starting="latest", **places).count() == 0
    messages.where("offset >= 20").write.mode("append").parquet(table)
    later = streams.topic_read(spark, folder, starting="latest", **places)
    assert sorted(map(tuple, later.select("partition", "offset").collect())) == sorted(map(tuple, messages.where("offset >= 20").select("partition", "offset").collect()))
    assert streams.topic_read(spark, folder).count() == messages.count()
