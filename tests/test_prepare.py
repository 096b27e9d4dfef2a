"""Preparation rules: pruning threshold, splits, weights, imputation, conforming."""

import pytest
from pyspark.sql import functions as F

from txnscore.operators import prepare
from txnscore.plans.prepare import dedupe_and_join
from txnscore.sources.tables import read_table


def test_exactly_ninety_percent_null_stays(spark):
    rows = [(i, None if i < 9 else 1.0, None if i < 10 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "TransactionID bigint, at_limit double, sparse double")
    assert prepare.drop_sparse_columns(df).columns == ["TransactionID", "at_limit"]
    empty = spark.createDataFrame([], "TransactionID bigint, a double")
    assert prepare.drop_sparse_columns(empty).columns == ["TransactionID", "a"]


def test_nan_is_not_null_for_pruning(spark):
    df = spark.createDataFrame([(i, float("nan")) for i in range(10)], "TransactionID bigint, a double")
    assert prepare.drop_sparse_columns(df).columns == ["TransactionID", "a"]


def test_split_is_independent_of_partitioning(spark, medium):
    t = read_table(spark, medium, "card_txns").select("TransactionID")
    a = prepare.train_test_split(t.repartition(1))
    b = prepare.train_test_split(t.repartition(7))
    assert a.exceptAll(b).count() == 0
    by_id = a.groupBy("TransactionID").agg(F.countDistinct("split").alias("n"))
    assert by_id.where("n > 1").count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.75 < share < 0.85


def test_sample_is_nested_and_sized(spark, medium):
    t = read_table(spark, medium, "card_txns").select("TransactionID").distinct()
    s2 = prepare.bernoulli_sample(t, 0.2)
    s4 = prepare.bernoulli_sample(t, 0.4)
    assert s2.exceptAll(s4).count() == 0
    assert 0.15 < s2.count() / t.count() < 0.25


def test_class_weight_needs_fraud_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "TransactionID bigint, isFraud int")
    with pytest.raises(ValueError):
        prepare.class_weight_value(df)
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "TransactionID bigint, isFraud int")
    assert prepare.class_weight_value(df) == 2.0


def test_impute_rules(spark):
    df = spark.createDataFrame([(1, 1, "", None), (2, None, " a", None), (3, 2, None, None)],
                               "TransactionID bigint, card int, s string, lost double")
    out = prepare.impute_sentinel(prepare.impute_mean(prepare.impute_unknown(df)))
    rows = {r["TransactionID"]: r for r in out.collect()}
    assert rows[2]["card"] == 1  # mean 1.5 truncated in an int column
    assert rows[1]["s"] == "" and rows[2]["s"] == " a" and rows[3]["s"] == "UNKNOWN"
    assert {r["lost"] for r in rows.values()} == {-1.0}


def test_conform_schema(spark):
    df = spark.createDataFrame([(1, "2.5", "x")], "TransactionID bigint, a string, extra string")
    out = prepare.conform_schema(df, [("a", "double"), ("TransactionID", "bigint"), ("b", "mystery")])
    assert out.columns == ["a", "TransactionID", "b"]
    assert dict(out.dtypes) == {"a": "double", "TransactionID": "bigint", "b": "string"}
    assert out.first()["a"] == 2.5


def test_sparse_columns_are_found_among_many_whatever_copies_a_key_has(spark):
    # The ten copies of key 0 count once.
    present = [(0, *["x"] * 70)] * 10
    rows = spark.createDataFrame(present + [(i, *["x"] * 68, None, "x" if i == 1 else None) for i in range(1, 20)],
                                 "TransactionID bigint, " + ", ".join(f"c{i} string" for i in range(70)))
    flags = prepare.presence_per_key(rows)
    assert flags.count() == 20 and flags.columns == rows.columns
    assert prepare.sparse_columns(flags) == ["c68"]  # 19 of 20 keys lack it, 18 of 20 lack c69


def test_wide_tables_are_dealt_into_parts_that_fit_a_task(spark, monkeypatch):
    monkeypatch.setattr(prepare, "TASK_BYTES", 320)
    t = spark.range(200).selectExpr("id AS TransactionID", "'x' AS a")
    joined = dedupe_and_join(t, t.select("TransactionID"))
    assert joined.rdd.getNumPartitions() == 20 and joined.count() == 200
    assert prepare.parts_by_size(t.limit(3)) is None
