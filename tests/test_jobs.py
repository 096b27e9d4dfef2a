"""Projections, published messages, stored tables and saved models, read back and compared with the raw tables."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, rows_of
from txnscore.functions.messages import message_key
from txnscore.plans import reports
from txnscore.plans.prepare import dedupe_and_join, raw_inputs

FRAUD = "CAST(isFraud AS DOUBLE)"


def test_label_projection_and_filter(spark, small):
    con = duck(small)
    want = con.execute(f"SELECT TransactionID, TransactionAmt, ProductCD, {FRAUD} FROM card_txns").fetchall()
    assert rows_of(reports.label_projection(spark, small).select("TransactionID", "TransactionAmt", "ProductCD", "label").collect()) == rows_of(want)
    want = con.execute(f"SELECT TransactionID, TransactionAmt, {FRAUD} FROM card_txns WHERE isFraud = 1").fetchall()
    assert want and rows_of(reports.label_filter(spark, small).select("TransactionID", "TransactionAmt", "label").collect()) == rows_of(want)


def test_merged_rows_read_back_with_their_types(spark, small):
    merged = reports.merge_job(spark, small)
    joined = duck(small).execute("SELECT TransactionID, isFraud, TransactionAmt, DeviceInfo, id_02 FROM card_txns JOIN txn_identity USING (TransactionID)").fetchall()
    got = merged.select("TransactionID", "isFraud", "TransactionAmt", "DeviceInfo", "id_02").collect()
    assert rows_of(got) == rows_of(joined)
    types = dict(merged.dtypes)
    assert types["TransactionAmt"] == "double" and types["DeviceInfo"] == "string" and len(types) == 103 + 41 - 1


@pytest.mark.parametrize("job, sql", [
    ("topic_publish", "SELECT * EXCLUDE isFraud FROM card_txns"),
    ("publish_job", "SELECT * EXCLUDE isFraud FROM card_txns JOIN txn_identity USING (TransactionID)"),
])
def test_published_messages_hold_every_row(spark, small, job, sql):
    found = duck(small).execute(sql)
    names = [c[0] for c in found.description]
    want = Counter(frozenset((n, v) for n, v in zip(names, row) if v is not None and v == v) for row in found.fetchall())
    messages = getattr(reports, job)(spark, small)
    assert Counter(frozenset(json.loads(bytes(m["value"])).items()) for m in messages.collect()) == want
    keyed = messages.select("key", F.get_json_object(F.col("value").cast("string"), "$.TransactionID").cast("bigint").alias("id"))
    assert keyed.where(F.col("key") != message_key("id")).count() == 0


def test_appended_table_holds_the_scored_rows(spark, small):
    pipe = reports.frozen_pipeline(spark, small)
    want = pipe.transform(dedupe_and_join(*raw_inputs(spark, small))).select(*[f.name for f in pipe.sink_schema().fields]).collect()
    stored = reports.table_append(spark, small)
    assert [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in pipe.sink_schema().fields]
    assert rows_of(stored.collect()) == rows_of(want)
    assert {r["prediction"]: r["n_rows"] for r in reports.table_scan(spark, small).collect()} == Counter(r["prediction"] for r in want)


def test_saved_trees_load_back(spark, small):
    saved = duck(small).execute("SELECT tree_id, node_id, feature, threshold, leaf_value FROM gbt_nodes").fetchall()
    loaded = reports.model_save(spark, small).select("tree_id", "node_id", "feature", "threshold", "leaf_value")
    assert rows_of(loaded.collect()) == rows_of(saved)


def test_reloaded_model_and_probability_arrays_agree_with_scores(spark, small):
    scores = {(r["TransactionID"], *r["probability"]) for r in reports.gbt_score(spark, small).collect()}
    arrays = reports.probability_array(spark, small)
    assert dict(arrays.dtypes)["probability"] == "array<double>"
    assert {(r["TransactionID"], *r["probability"]) for r in arrays.collect()} == scores
    check, area = reports.model_reload_check(spark, small).first(), reports.frozen_pr_auc(spark, small).first()
    assert (check["n_rows"], check["n_mismatch"]) == (area["n_rows"], 0)
    assert check["pr_auc_before"] == check["pr_auc_after"] == pytest.approx(area["pr_auc"], abs=1e-12)


def test_exported_schemas_name_every_surviving_column(spark, small, tmp_path):
    got = [tuple(r) for r in reports.schema_export(spark, small, path=str(tmp_path)).collect()]
    prepared = sorted(reports.prepare_job(*raw_inputs(spark, small)).dtypes)
    assert sorted(r[1:] for r in got if r[0] == "prepared") == prepared
    features = [c for c, _ in prepared if c not in ("TransactionID", "isFraud")]
    assert sorted(r[1:] for r in got if r[0] == "features") == [(c, "double") for c in features]
    written = spark.read.options(header=True).csv(str(tmp_path / "features" / "catalog_csv"))
    assert [r["column_name"] for r in written.collect()] == features
    assert json.loads(spark.read.text(str(tmp_path / "prepared" / "fields_json")).first()[0]) == [c for c, _ in prepared]
