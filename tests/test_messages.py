"""JSON messages: encoding, keys, decoding and quarantine."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from txnscore.functions.messages import json_decode, json_encode, message_key
from txnscore.operators.validation import message_quarantine
from txnscore.plans import reports
from txnscore.sources.tables import read_table


def python_reason(value):
    """Brute-force reason for one payload, following the JSON grammar plus bare NaN tokens."""
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "invalid_json"
    if not isinstance(obj, dict):
        return "invalid_json"
    k = obj.get("TransactionID")
    if k is None or isinstance(k, bool) or not isinstance(k, int):
        return "missing_key"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, scale):
    msgs = read_table(spark, data_dir(scale), "txn_messages")
    got = {(r["partition"], r["offset"], r["reason"]) for r in message_quarantine(msgs).collect()}
    want = set()
    for r in msgs.select("partition", "offset", "value").collect():
        reason = python_reason(r["value"])
        if reason:
            want.add((r["partition"], r["offset"], reason))
    assert got == want
    assert {x[2] for x in got} <= {"null_value", "invalid_json", "missing_key"}


def test_quarantine_takes_exactly_one_json_object(spark):
    # made-up payloads, most of them deliberately broken
    good = ['{"TransactionID":1}', ' {"TransactionID":1,"x":NaN} ']
    broken = ['{"TransactionID":1} trailing', '{"TransactionID":1}{"TransactionID":2}', '{"TransactionID":1},{"TransactionID":2}',
              "{'TransactionID':1}", '{"TransactionID":1}]garbage', '{"TransactionID":1}],[', '{"TransactionID":1}}', '{"TransactionID":1}},{',
              '{"TransactionID":1},"w":{"TransactionID":2}', '{"TransactionID":1,}', '{"TransactionID":1', "[]", "", "null", "7"]
    rows = [("t", 0, i, bytearray(v.encode())) for i, v in enumerate(good + broken)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r["offset"]: r["reason"] for r in message_quarantine(df).collect()}
    assert got == {i: "invalid_json" for i in range(len(good), len(rows))}


def test_decode_edge_cases(spark):
    # made-up payloads covering the permissive parsing rules
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("d", T.DoubleType()), T.StructField("i", T.IntegerType())])
    rows = [('{"k":1,"s":NaN,"d":NaN,"i":3}',), ('{"k":1,"s":"x","d":1,"i":3.0}',),
            ('{"k":1,"s":5,"d":"abc","i":NaN,"z":1}',), ('{"K":1,"s":"x"}',), ("{bad",), ('{"k":1,"s":"x"} and more',), (None,)]
    df = spark.createDataFrame(rows, "value string")
    out = json_decode(df, schema).collect()
    assert math.isnan(out[0]["d"]) and out[0]["s"] is None and out[0]["i"] == 3
    assert out[1]["i"] is None and out[1]["s"] == "x" and out[1]["d"] == 1.0
    assert out[2]["s"] == "5" and out[2]["d"] is None and out[2]["i"] is None
    assert out[3]["k"] is None and out[3]["s"] == "x"
    assert all(r[c] is None for r in out[4:] for c in "ksdi")


def test_json_encode_round_trip(spark, medium):
    t = read_table(spark, medium, "card_txns")
    enc = json_encode(t)
    parsed = enc.select(F.from_json(F.col("value").cast("string"), t.schema).alias("r")).select("r.*")
    norm = t.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if dt in ("double", "float") else F.col(c)
                      for c, dt in t.dtypes])
    assert parsed.exceptAll(norm).count() == 0 and norm.exceptAll(parsed).count() == 0
    sample = enc.first()["value"].decode("utf-8")
    assert "NaN" not in sample and "null" not in sample


def test_json_encode_keeps_text(spark):
    # made-up row with non-ASCII text, NaN and null
    df = spark.createDataFrame([(1, None, float("nan"), "é")], "TransactionID bigint, a string, d double, s string")
    text = json_encode(df).first()["value"].decode("utf-8")
    assert json.loads(text) == {"TransactionID": 1, "s": "é"}
    assert "é" in text


def test_message_keys_are_stable_and_spread(spark, medium):
    t = read_table(spark, medium, "card_txns")
    a = t.select("TransactionID", message_key().alias("key"))
    b = t.repartition(7).select("TransactionID", message_key().alias("key"))
    assert a.exceptAll(b).count() == 0
    ids = a.dropDuplicates(["TransactionID"])
    n = ids.count()
    shares = {r["key"]: r["count"] / n for r in ids.groupBy("key").count().collect()}
    assert set(shares) == {str(i) for i in range(11)}
    assert all(0.04 <= s <= 0.14 for s in shares.values())


def test_input_validation_matches_pandas(spark, medium):
    got = {(r["table_name"], r["check"]): r["n"] for r in reports.input_validation(spark, medium).collect()}
    t = read_table(spark, medium, "card_txns").toPandas()
    i = read_table(spark, medium, "txn_identity").toPandas()
    m = read_table(spark, medium, "txn_messages").toPandas()
    for name, df in (("card_txns", t), ("txn_identity", i)):
        distinct = df.astype(str).drop_duplicates()
        assert got[(name, "rows")] == len(df)
        assert got[(name, "distinct_rows")] == len(distinct)
        assert got[(name, "distinct_keys")] == df["TransactionID"].nunique()
        assert got[(name, "repeated_keys")] == int((distinct.groupby("TransactionID").size() >= 2).sum())
    assert got[("txn_identity", "orphan_keys")] == len(set(i["TransactionID"]) - set(t["TransactionID"]))
    reasons = [python_reason(v) for v in m["value"]]
    assert got[("txn_messages", "rows")] == len(m)
    for check in ("null_value", "invalid_json", "missing_key"):
        assert got[("txn_messages", check)] == reasons.count(check)
    pairs = {(k, None if v is None else bytes(v)) for k, v in zip(m["key"], m["value"])}
    assert got[("txn_messages", "replayed")] == len(m) - len(pairs)
