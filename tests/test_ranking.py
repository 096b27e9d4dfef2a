"""Distributed ranks against plain sorting."""

import random

from pyspark.sql import functions as F

from txnscore.operators.ranking import rank_rows, running_totals


def test_ranks_equal_a_sort(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "a", "a", "b", None]), pick.randint(0, 40), i) for i in range(5000)] + [("c", None, 5000)]
    df = spark.createDataFrame(rows, "g string, n int, id int").repartition(7)
    order = lambda r: (r[1] is None, -(r[1] or 0), r[2])
    expected = {r[2]: i for i, r in enumerate(sorted(rows, key=order))}
    got = rank_rows(df, [F.col("n").desc_nulls_last(), F.col("id")])
    assert {r["id"]: r["rank"] for r in got.collect()} == expected

    within = {}
    for g in ("a", "b", "c", None):
        within |= {r[2]: i for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=order))}
    got = rank_rows(df, [F.col("n").desc_nulls_last(), F.col("id")], group="g", name="code")
    assert {r["id"]: r["code"] for r in got.collect()} == within


def test_no_rows_have_no_ranks(spark):
    assert rank_rows(spark.createDataFrame([], "id int"), [F.col("id")]).collect() == []


def test_running_totals_equal_a_loop(spark):
    pick = random.Random(4)
    rows = [(pick.choice("aaab"), i, pick.randint(-5, 9)) for i in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, id int, n int").repartition(5), [F.col("id").desc()], ["n"], group="g")
    expected, total = {}, {"a": 0, "b": 0}
    for g, i, n in reversed(rows):
        total[g] += n
        expected[i] = total[g]
    assert {r["id"]: r["total_n"] for r in got.collect()} == expected
