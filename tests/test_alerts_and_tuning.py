"""Alert reasons, calibration, backfills and tuning, against plain versions and the raw tables."""

import hashlib
import os
import random
import tempfile
import threading
from fractions import Fraction

import pytest
from txnscore.operators.calibration import calibration_steps
from txnscore.plans import reports
from txnscore.sources.tables import read_table


def pooled(rows):
    """Steps by pooling neighbours in exact fractions: first and last probability, rows and positives."""
    steps = []
    for p in sorted({p for p, _ in rows}):
        labels = [y for q, y in rows if q == p]
        steps.append((p, p, len(labels), sum(y == 1 for y in labels)))
        while len(steps) > 1 and Fraction(*steps[-2][:1:-1]) >= Fraction(*steps[-1][:1:-1]):
            (a, _, n, x), (_, b, m, y) = steps[-2:]
            steps[-2:] = [(a, b, n + m, x + y)]
    return steps


@pytest.mark.parametrize("levels", [1, 7, 300])
def test_calibration_pools_like_exact_fractions(spark, levels):
    pick = random.Random(levels)
    rows = [(round(pick.randint(1, levels) / levels, 9), 0) for _ in range(600)]
    rows = [(p, int(pick.random() < p * p)) for p, _ in rows] + [(0.5, None)]
    df = spark.createDataFrame(rows + [(None, 1), (float("nan"), 1)], "p double, y int").repartition(5)
    got = sorted(map(tuple, calibration_steps(df, "p", "y").collect()))
    assert [r[1:5] for r in got] == pooled(rows)
    assert [r[0] for r in got] == list(range(1, len(got) + 1)) and all(r[5] == r[4] / r[3] for r in got)


def test_calibration_without_frauds_or_rows(spark):
    rows = spark.createDataFrame([(0.1, 0), (0.7, 0), (0.3, 0)], "p double, y int")
    assert [tuple(r) for r in calibration_steps(rows, "p", "y").collect()] == [(1, 0.1, 0.7, 3, 0, 0.0)]
    assert calibration_steps(rows.limit(0), "p", "y").count() == 0


def fold_of(key):
    return int(3 * int(hashlib.md5(f"42:fold:{key}".encode()).hexdigest()[:8], 16) / 2**32)


def test_small_joined_rows_have_no_more_parts_than_tasks_can_run(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        joined = reports.prepare_job(*reports.raw_inputs(spark, small)).persist()
        assert joined.count() and joined.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        joined.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
