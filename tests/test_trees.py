"""Tree scoring against a brute-force walk, and trained trees against Spark ML's own scores."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.operators import trees
from txnscore.operators.evaluation import pr_auc
from txnscore.plans import reports
from txnscore.plans.prepare import dedupe_and_join, prepare_job, raw_inputs


def walk(nodes, row):
    """Margin of one filled row by following each tree from its root."""
    by_tree = {}
    for n in nodes:
        by_tree.setdefault(n["tree_id"], {})[n["node_id"]] = n
    margin = 0.0
    for tid, tree in by_tree.items():
        if 0 not in tree:
            continue
        node = tree[0]
        while node["left_child"] is not None or node["right_child"] is not None:
            v = row[node["feature"]] if node["feature"] is not None else None
            if v is None:
                go_left = False
            elif node["left_categories"] is not None:
                go_left = v in set(node["left_categories"])
            elif node["threshold"] is not None:
                go_left = float(v) <= node["threshold"]
            else:
                go_left = False
            nxt = node["left_child"] if go_left else node["right_child"]
            if nxt not in tree:
                break
            node = tree[nxt]
        margin += node["tree_weight"] * (node["leaf_value"] or 0.0)
    return margin


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frozen_scores_match_a_tree_walk(spark, scale):
    folder = data_dir(scale)
    pipe = reports.frozen_pipeline(spark, folder)
    rows = dedupe_and_join(*raw_inputs(spark, folder))
    filled = pipe.fill(rows)
    scored = pipe.score(filled).collect()
    nodes = pipe.node_rows()
    assert scored
    for r in scored:
        m = walk(nodes, r.asDict())
        assert r["margin"] == pytest.approx(m, abs=1e-12)
        p = 1.0 / (1.0 + math.exp(-2.0 * m))
        assert r["probability"][1] == pytest.approx(p, abs=1e-12)
        assert abs(sum(r["probability"]) - 1.0) < 1e-12
        assert r["prediction"] == (1.0 if m > 0 else 0.0)


def test_missing_values_take_saved_fills(spark, small):
    pipe = reports.frozen_pipeline(spark, small)
    fills = pipe.fills()
    num = next(c for c, (n, t) in fills.items() if n is not None and c.startswith("V"))
    text = next(c for c, (n, t) in fills.items() if t is not None)
    df = spark.createDataFrame([(1, float("nan"), None), (2, None, None)], f"TransactionID bigint, {num} double, {text} string")
    out = pipe.fill(df).collect()
    for r in out:
        assert r[num] == fills[num][0]
        assert r[text] == "UNKNOWN"
        # absent features are filled too
        assert r["TransactionAmt"] == fills["TransactionAmt"][0]


def test_gbt_train_output_shape(spark, medium):
    nodes = reports.gbt_train(spark, medium).collect()
    tree_ids = {n["tree_id"] for n in nodes}
    assert tree_ids == set(range(20))
    for n in nodes:
        assert n["tree_weight"] == (1.0 if n["tree_id"] == 0 else 0.1)
    by_tree = {}
    for n in nodes:
        by_tree.setdefault(n["tree_id"], {})[n["node_id"]] = n

    def depth(tree, nid):
        n = tree[nid]
        return 0 if n["left_child"] is None else 1 + max(depth(tree, n["left_child"]), depth(tree, n["right_child"]))

    assert all(depth(t, 0) <= 5 for t in by_tree.values())


def test_frozen_pr_auc_is_exact(spark, medium):
    pipe = reports.frozen_pipeline(spark, medium)
    rows = dedupe_and_join(*raw_inputs(spark, medium))
    scored = pipe.transform(rows, keep=("isFraud",)).select(F.col("probability")[1].alias("p"), "isFraud").collect()
    got = reports.frozen_pr_auc(spark, medium).first()
    assert got["n_rows"] == len(scored)
    assert got["pr_auc"] == pytest.approx(brute_pr_auc([(r["p"], r["isFraud"]) for r in scored]), abs=1e-12)


def brute_pr_auc(pairs):
    pos = sum(1 for _, y in pairs if y == 1)
    scores = sorted({s for s, _ in pairs}, reverse=True)
    area, prev_r, prev_p = 0.0, 0.0, None
    for s in scores:
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        n = sum(1 for x, _ in pairs if x >= s)
        r, p = tp / pos, tp / n
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def test_pr_auc_edge_cases(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.9, 0.0), (0.5, 1.0), (0.1, 0.0)], "s double, label double")
    assert pr_auc(df, "s", "label") == pytest.approx(brute_pr_auc([(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0)]))
    none = spark.createDataFrame([(0.9, 0.0)], "s double, label double")
    assert pr_auc(none, "s", "label") is None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_binned_pr_auc_is_close_to_exact(spark, scale):
    folder = data_dir(scale)
    exact = reports.pr_auc(spark, folder).first()["pr_auc"]
    binned = reports.pr_auc_binned(spark, folder).first()["pr_auc"]
    assert 0.0 <= binned <= 1.0
    assert abs(binned - exact) <= 0.02
