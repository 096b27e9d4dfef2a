"""Queries without reference SQL, checked against brute-force pandas versions."""

import json
import math

import pandas as pd
import pytest
from txnscore.plans import reports, streams
from txnscore.sources.tables import read_table


def loads(value):
    try:
        return json.loads(bytes(value).decode("utf-8"))
    except (TypeError, ValueError, UnicodeDecodeError):
        return None


def test_saved_encoding_matches_lookup(spark, medium):
    got = {(r["partition"], r["offset"]): r.asDict() for r in streams.apply_saved_encoding(spark, medium).collect()}
    codes = read_table(spark, medium, "category_codes").toPandas()
    spec = read_table(spark, medium, "feature_spec").toPandas()
    vocab = {c: dict(zip(g["category"], g["code"])) for c, g in codes.groupby("column_name")}
    strings = spec[spec["source_type"] == "string"]["column_name"].tolist()
    msgs = read_table(spark, medium, "txn_messages").toPandas()
    n_good = 0
    for _, m in msgs.iterrows():
        obj = loads(m["value"])
        if not isinstance(obj, dict) or not isinstance(obj.get("TransactionID"), int) or isinstance(obj.get("TransactionID"), bool):
            continue
        n_good += 1
        row = got[(m["partition"], m["offset"])]
        for c in strings:
            v = obj.get(c)
            if v is None or (isinstance(v, float) and math.isnan(v)):
                v = "UNKNOWN"
            elif not isinstance(v, str):
                v = json.dumps(v)
            want = vocab[c].get(v, len(vocab[c]))
            assert row[c] == float(want), (c, v)
    assert n_good == len(got)


def test_per_batch_index_matches_pandas(spark, small):
    got = {(r["partition"], r["offset"]): r.asDict() for r in streams.string_index_per_batch(spark, small).collect()}
    spec = read_table(spark, small, "feature_spec").toPandas()
    strings = spec[spec["source_type"] == "string"]["column_name"].tolist()

    def fields(value):
        try:
            found = json.loads(bytes(value).decode("utf-8"))
        except (TypeError, ValueError):
            return dict.fromkeys(strings)
        return {c: v if (v := found.get(c)) == v else None for c in strings}

    messages = read_table(spark, small, "txn_messages").toPandas()
    decoded = pd.DataFrame([{"partition": m.partition_, "offset": m.offset, **fields(m.value)} for m in messages.rename(columns={"partition": "partition_"}).itertuples()])
    for part, batch in decoded.groupby("partition"):
        for c in strings:
            counts = batch[c].dropna().value_counts()
            order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            code = {v: i for i, (v, _) in enumerate(order)}
            for _, r in batch.iterrows():
                want = code.get(r[c], len(code)) if r[c] is not None else len(code)
                assert got[(part, r["offset"])][c] == float(want)
    assert len(got) == len(decoded)


def test_column_catalog_and_roles(spark, small):
    t = read_table(spark, small, "card_txns")
    cat = reports.column_catalog(spark, small).collect()
    assert [r["column_name"] for r in cat] == sorted(t.columns, key=lambda s: s.encode("utf-8"))
    pdf = t.toPandas()
    for r in cat:
        assert r["position"] == t.columns.index(r["column_name"])
        assert r["non_null"] == int(pdf[r["column_name"]].notna().sum() if pdf[r["column_name"]].dtype == object
                                    else t.where(t[r["column_name"]].isNotNull()).count())
    roles = {r["column_name"]: (r["role"], r["data_type"], r["position"]) for r in reports.select_by_type(spark, small).collect()}
    assert roles["TransactionID"] == ("key", "bigint", 0)
    assert roles["isFraud"][0] == "label"
    assert roles["card1"] == ("numeric", "int", 5)
    assert roles["DeviceInfo"][0] == "categorical"
    assert len(roles) == len(t.columns) + len(read_table(spark, small, "txn_identity").columns) - 1


def test_table_shape_of_an_empty_table(spark):
    from txnscore.operators.profile import table_shape

    empty = spark.createDataFrame([], "a int, b string")
    assert table_shape({"e": empty}).first().asDict() == {"table_name": "e", "n_rows": 0, "n_columns": 2}


def test_null_profile_counts_nan_as_value(spark):
    from txnscore.operators.profile import class_balance, column_means, null_profile

    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert null_profile(df, "t").first()["null_count"] == 1
    means = column_means(df).first()
    assert means["mean"] == 1.0 and means["n_values"] == 1
    empty = class_balance(spark.createDataFrame([], "isFraud int")).first()
    assert empty["pct_fraud"] is None and empty["ratio"] is None
    none = class_balance(spark.createDataFrame([(0,)], "isFraud int")).first()
    assert none["ratio"] is None and none["pct_normal"] == 100.0
    assert pd.isna(None)
