"""Fill values, vocabularies, codes and vectors."""

import math

import pytest

from txnscore.operators import encoding
from txnscore.plans import reports
from txnscore.plans.prepare import prepare_job, raw_inputs


def test_vocabulary_order_and_unseen_codes(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "x string")
    vocab = encoding.fit_vocabularies(df, ["x"])
    assert {(r["category"], r["code"], r["n"]) for r in vocab.collect()} == {("b", 0, 2), ("a", 1, 1), ("c", 2, 1)}
    probe = spark.createDataFrame([("a",), ("z",), (None,)], "x string")
    assert sorted(r["x"] for r in encoding.encode_categories(probe, encoding.Vocabularies.of(vocab), ["x"]).collect()) == [1.0, 3.0, 3.0]


def test_case_and_spaces_make_distinct_categories(spark):
    df = spark.createDataFrame([("Inboxly.example",), ("inboxly.example ",), ("inboxly.example ",)], "x string")
    vocab = {r["category"]: r["code"] for r in encoding.fit_vocabularies(df, ["x"]).collect()}
    assert vocab == {"inboxly.example ": 0, "Inboxly.example": 1}


def test_per_batch_codes(spark):
    df = spark.createDataFrame(
        [(0, 1, "a", None), (0, 2, "a", None), (0, 3, "b", None), (1, 4, "b", None), (1, 5, None, None)],
        "batch int, id int, x string, y string",
    )
    out = {r["id"]: (r["x"], r["y"]) for r in encoding.string_index_per_batch(df, "batch", ["x", "y"], ["id"]).collect()}
    assert out == {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0), 4: (0.0, 0.0), 5: (1.0, 0.0)}


def test_assemble_skip_and_keep(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 2.0), (3, float("nan"), 1.0)], "TransactionID bigint, a double, b double")
    skip = encoding.assemble_skip(df, ["a", "b"]).collect()
    assert [(r[0], list(r[1])) for r in skip] == [(1, [1.0, 2.0])]
    keep = {r[0]: list(r[1]) for r in encoding.assemble_keep(df, ["a", "b"]).collect()}
    assert keep[1] == [1.0, 2.0] and math.isnan(keep[2][0]) and math.isnan(keep[3][0]) and keep[3][1] == 1.0


def test_fill_values_truncate_ints_and_default_to_minus_one(spark):
    df = spark.createDataFrame([(1, 1, None, "x"), (2, 2, None, None), (3, 2, None, None)], "k int, i int, d double, s string")
    fills = {r["column_name"]: (r["fill_number"], r["fill_text"]) for r in encoding.fit_fill_values(df, ["i", "d", "s"]).collect()}
    assert fills == {"i": (1.0, None), "d": (-1.0, None), "s": (None, "UNKNOWN")}
    neg = spark.createDataFrame([(-1,), (-2,), (-2,)], "i int")
    assert encoding.fit_fill_values(neg, ["i"]).first()["fill_number"] == -1.0


def test_saved_encoding_ignores_other_rows(spark, small):
    full = {(r["partition"], r["offset"]): r for r in reports_saved_encoding(spark, small).collect()}
    pipe = reports.frozen_pipeline(spark, small)
    counts = pipe.vocabularies().counts
    assert all(0 <= r[c] <= counts[c] for r in full.values() for c in pipe.string_features())


def reports_saved_encoding(spark, folder):
    from txnscore.plans.streams import apply_saved_encoding

    return apply_saved_encoding(spark, folder)


@pytest.mark.parametrize("listed, broadcast", [(1000, 10_000), (3, 10_000), (3, 10), (0, 0)])
def test_unseen_code_is_per_column(spark, monkeypatch, listed, broadcast):
    monkeypatch.setattr(encoding, "LISTED_CODES", listed)
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast)
    codes = spark.createDataFrame([("p", "a", 0), ("p", "b", 1), ("p", "c", 2), ("p", "d", 3), ("q", "x", 0)], "column_name string, category string, code int")
    df = spark.createDataFrame([(1, "zz", "zz"), (2, "a", "x"), (3, None, None), (4, "d", "a")], "id int, p string, q string")
    out = {r["id"]: (r["p"], r["q"]) for r in encoding.encode_categories(df, encoding.Vocabularies.of(codes), ["p", "q"]).collect()}
    assert out == {1: (4.0, 1.0), 2: (0.0, 0.0), 3: (4.0, 1.0), 4: (3.0, 1.0)}
