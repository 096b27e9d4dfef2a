"""The training job: what it reports and what it saves."""

import os
import tempfile
import threading

import pytest

from tests.conftest import duck
from txnscore.operators.pipeline import ScoringPipeline
from txnscore.operators.prepare import with_identity
from txnscore.plans import reports
from txnscore.plans.prepare import dedupe_and_join


def test_train_job_counts_rows_and_saves_model_and_catalogue(spark, small):
    path = os.path.join(tempfile.mkdtemp(), "model")
    got = {r["split"]: (r["n_rows"], r["n_positive"]) for r in reports.train_job(spark, small, model_path=path).collect()}
    want = duck(small).execute(reports.SPLIT_CLASS_BALANCE_SQL).fetchall()
    assert got == {split: (rows, fraud) for split, rows, fraud, *_ in want}
    catalogue = {r["column_name"]: r["data_type"] for r in spark.read.options(header=True).csv(f"{path}/catalog_prepared/catalog_csv").collect()}
    assert catalogue["ProductCD"] == "string" and catalogue["TransactionID"] == "bigint"
    assert "classWeight" not in catalogue and "label" not in catalogue
    loaded = ScoringPipeline.load(spark, path)
    assert set(loaded.feature_names()) == set(catalogue) - {"TransactionID", "isFraud"}
    assert loaded.nodes.select("tree_id").distinct().count() == 20


def test_join_keeps_one_copy_of_transactions_with_identity(spark):
    transactions = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "TransactionID long, x string")
    identity = spark.createDataFrame([(1, "p"), (1, "q"), (1, "q"), (3, None), (4, "r")], "TransactionID long, y string")
    assert sorted(tuple(r) for r in with_identity(transactions, identity).collect()) == [(1, "a"), (3, None)]
    assert sorted(map(str, map(tuple, dedupe_and_join(transactions, identity).collect()))) == ["(1, 'a', 'p')", "(1, 'a', 'q')", "(3, None, None)"]
