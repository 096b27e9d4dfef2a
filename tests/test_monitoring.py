"""Reports for running the model, against brute-force versions."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from txnscore.operators import evaluation
from txnscore.operators.drift import compare_columns
from txnscore.plans.prepare import dedupe_and_join, raw_inputs
from txnscore.sources.tables import read_table


def test_thresholds_flag_what_reaches_them(spark):
    pick = np.random.default_rng(1)
    rows = [(float(p), int(y)) for p, y in zip(pick.random(500), pick.random(500) < 0.2)] + [(t / 100, 1) for t in range(101)]
    rows += [(float(np.nextafter(t / 100, 0)), 0) for t in range(1, 101)]
    got = evaluation.alert_thresholds(spark.createDataFrame(rows, "p double, y int"), "p", "y").collect()
    positives = sum(y for _, y in rows)
    assert len(got) == 101
    for r in got:
        flagged = [y for p, y in rows if p >= r["threshold_pct"] / 100]
        assert (r["n_flagged"], r["n_caught"]) == (len(flagged), sum(flagged))
        assert r["precision"] == pytest.approx(sum(flagged) / len(flagged)) and r["recall"] == pytest.approx(sum(flagged) / positives)
    none = evaluation.alert_thresholds(spark.createDataFrame([], "p double, y int"), "p", "y").collect()
    assert {tuple(r)[1:] for r in none} == {(0, 0, None, None)} and len(none) == 101


def column_distance(a, b):
    if not len(a) or not len(b):
        return None
    if a.dtype == object:
        shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0)
        return float((shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2)
    x, y = np.sort(a.to_numpy(float)), np.sort(b.to_numpy(float))
    at = np.union1d(x, y)
    return float(np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max())


def test_drift_of_empty_and_absent_columns(spark):
    history = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, None)], "x double, s string")
    known = spark.createDataFrame([("s", "a")], "column_name string, category string")
    got = {r["column_name"]: tuple(r)[1:] for r in compare_columns(history, history.select("s"), {"x": False, "s": True}, known).collect()}
    assert got == {"x": (pytest.approx(2 / 3), 1.0, None, None), "s": (pytest.approx(1 / 3), pytest.approx(1 / 3), 0.0, 0.5)}
    got = compare_columns(history, history.limit(0), {"x": False}, known).first()
    assert tuple(got) == ("x", pytest.approx(2 / 3), None, None, None)
