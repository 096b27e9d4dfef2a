"""Boosted trees: fit with Spark ML, store as a node table, score as one expression.

The node table has one row per node: ``tree_id, tree_weight, node_id,
feature, threshold, left_categories, left_child, right_child, leaf_value``.
A numeric test sends ``value <= threshold`` left; a category test sends
values in ``left_categories`` left; node 0 is the root.

Scoring compiles the table into one nested ``CASE`` expression per tree, so a
table or a micro-batch is scored in a single projection inside the JVM. The
node table is model state, bounded by trees times nodes per tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.schema import col_ref

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), True),
        T.StructField("tree_weight", T.DoubleType(), True),
        T.StructField("node_id", T.IntegerType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("left_categories", T.ArrayType(T.StringType()), True),
        T.StructField("left_child", T.IntegerType(), True),
        T.StructField("right_child", T.IntegerType(), True),
        T.StructField("leaf_value", T.DoubleType(), True),
    ]
)


def fit_gbt(
    examples: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = "classWeight",
    max_iter: int = 20,
    max_depth: int = 5,
    step_size: float = 0.1,
    max_bins: int = 2000,
    seed: int = 42,
    checkpoint_interval: int = 10,
) -> GBTClassificationModel:
    """Fit weighted binary boosted trees with logistic loss."""
    gbt = GBTClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        seed=seed,
        lossType="logistic",
        checkpointInterval=checkpoint_interval,
    )
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return gbt.fit(examples)


def model_nodes(
    spark: SparkSession,
    model: GBTClassificationModel,
    features: list[str],
    strings: list[str],
    codes: DataFrame,
    folder: str,
) -> DataFrame:
    """The fitted trees in the node-table layout, features by name.

    The model is written with Spark ML's own persistence and its node data is
    read back as a table, so no tree is walked on the driver. A split of a text
    feature, whose codes are ordered by frequency, becomes the list of the
    categories at or below it; an unseen value has the largest code and goes right.
    """
    model.write().overwrite().save(folder)
    data = spark.read.parquet(f"{folder}/data")
    weights = spark.read.parquet(f"{folder}/treesMetadata").toDF("treeID", "metadata", "weights")
    names = spark.createDataFrame(list(enumerate(features)), "featureIndex int, feature string")
    vocab = codes.select(F.col("column_name").alias("feature"), "code", "category")
    nodes = data.select(
        F.col("treeID").alias("tree_id"),
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("lc"),
        F.col("nodeData.rightChild").alias("rc"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cuts"),
    ).join(F.broadcast(names), on="featureIndex", how="left")
    text = F.coalesce(F.col("feature").isin(*strings), F.lit(False))
    cats = (
        nodes.where((F.col("lc") >= 0) & text)
        .select("tree_id", "node_id", "feature", F.col("cuts")[0].alias("cut"))
        .join(vocab, on="feature", how="inner")
        .where("code <= cut")
        .groupBy("tree_id", "node_id")
        .agg(F.sort_array(F.collect_list("category")).alias("left_categories"))
    )
    leaf = F.col("lc") < 0
    out = (
        nodes.join(cats, on=["tree_id", "node_id"], how="left")
        .join(weights.select(F.col("treeID").alias("tree_id"), F.col("weights").alias("tree_weight")), "tree_id")
        .select(
            F.col("tree_id").cast("int"),
            F.col("tree_weight").cast("double"),
            F.col("node_id").cast("int"),
            F.when(~leaf, F.col("feature")).alias("feature"),
            F.when(~leaf & ~text, F.col("cuts")[0]).alias("threshold"),
            F.when(~leaf & text, F.coalesce("left_categories", F.array().cast("array<string>"))).alias(
                "left_categories"
            ),
            F.when(~leaf, F.col("lc")).cast("int").alias("left_child"),
            F.when(~leaf, F.col("rc")).cast("int").alias("right_child"),
            F.when(leaf, F.col("prediction")).alias("leaf_value"),
        )
    )
    return out


def collect_nodes(nodes: DataFrame) -> list[dict]:
    """The node table on the driver: the settings of the fit bound its size, not the rows scored."""
    return [r.asDict() for r in nodes.collect()]


def sql_double(x: float) -> str:
    """A double as Spark SQL text that parses back to the same value."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({x!r}D)"


def sql_string(text: str) -> str:
    """Any text as a Spark SQL string literal, via its UTF-8 bytes."""
    return f"CAST(X'{text.encode('utf-8').hex()}' AS STRING)" if text else "''"


def _leaf_value(node: dict) -> str:
    v = node.get("leaf_value")
    return sql_double(v if v is not None else 0.0)


def _tree_sql(tree: dict[int, dict], node_id: int, ref_of, above: frozenset[int] = frozenset()) -> str:
    """SQL expression of one subtree.

    A node without children is a leaf. A node with a threshold sends
    ``value <= threshold`` left, one with categories sends listed values
    left, and any other value, a null or a node with no test goes right. A
    branch to a child that is not in the table ends at the current node, and
    a missing leaf value adds nothing.
    """
    node = tree[node_id]
    lc, rc = node.get("left_child"), node.get("right_child")
    if lc is None and rc is None:
        return _leaf_value(node)
    if node_id in above:
        raise ValueError(f"node {node_id} is its own descendant")
    above |= {node_id}
    ref = ref_of(node["feature"]) if node.get("feature") is not None else None
    if ref is None:
        test = "FALSE"
    elif node.get("left_categories") is not None:
        cats = list(node["left_categories"])
        test = f"CAST({ref} AS STRING) IN ({', '.join(sql_string(c) for c in cats)})" if cats else "FALSE"
    elif node.get("threshold") is not None:
        test = f"CAST({ref} AS DOUBLE) <= {sql_double(node['threshold'])}"
    else:
        test = "FALSE"
    left = _tree_sql(tree, lc, ref_of, above) if lc in tree else _leaf_value(node)
    right = _tree_sql(tree, rc, ref_of, above) if rc in tree else _leaf_value(node)
    # A test of a null goes right too. IF compiles to the least code, of which a stage holds a limited amount.
    return f"IF({test}, {left}, {right})"


def tree_terms(node_rows: list[dict], ref_of=None) -> dict[int, str]:
    """The weighted output of each tree as SQL text, in the order in which they are added up."""
    ref_of = ref_of or col_ref
    trees: dict[int, dict[int, dict]] = {}
    weights: dict[int, float] = {}
    for r in node_rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r
        weights[r["tree_id"]] = r["tree_weight"]
    return {t: f"{sql_double(weights[t])} * ({_tree_sql(trees[t], 0, ref_of)})" for t in sorted(trees) if 0 in trees[t]}


def margin_sql(node_rows: list[dict], ref_of=None) -> str:
    """Weighted sum of tree outputs as one SQL expression.

    ``ref_of(feature)`` gives the SQL text a test reads; by default the
    column of that name. The text is parsed once by Spark, which keeps the
    cost of building a plan independent of the number of nodes.
    """
    return " + ".join(tree_terms(node_rows, ref_of).values()) or "0.0D"


def tree_values(tree: dict[int, dict], passes: dict[int, np.ndarray | bool], node_id: int = 0) -> np.ndarray | float:
    """Outputs of one tree, by the rules of ``_tree_sql``; ``passes`` tells for each node which rows go left."""
    node = tree[node_id]
    own = 0.0 if node["leaf_value"] is None else node["leaf_value"]
    if node["left_child"] is None and node["right_child"] is None:
        return own
    left, right = (lambda c=node[side]: tree_values(tree, passes, c) if c in tree else own for side in ("left_child", "right_child"))
    passed = passes[node_id]
    if isinstance(passed, bool):
        return left() if passed else right()
    return np.where(passed, left(), right())


def margins_without_each(df: DataFrame, node_rows: list[dict], fills: dict[str, str], keep: list[str], above: float = -math.inf) -> DataFrame:
    """``keep`` columns, ``margin``, and ``column_name`` and ``margin_without`` for each tested feature.

    ``df`` holds filled rows; ``fills`` has the SQL text of each feature's fill value. Rows whose
    margin is not greater than ``above`` are left out before any feature is. Tasks compute every
    tree once for a batch of rows, and again only for the features that it tests. The plan has a
    column for each feature instead of an expression for each node, so it is made in no time.
    """
    weights = {t: next(r["tree_weight"] for r in node_rows if r["tree_id"] == t) for t in tree_terms(node_rows)}
    forest = {t: {r["node_id"]: r for r in node_rows if r["tree_id"] == t} for t in weights}
    features = sorted({r["feature"] for r in node_rows if r["feature"] is not None})
    testing = {f: [t for t in forest if any(n["feature"] == f for n in forest[t].values())] for f in features}

    def kind(node: dict) -> str | None:
        if node["feature"] is None or node["left_categories"] is node["threshold"] is None:
            return None
        return "DOUBLE" if node["left_categories"] is None else "STRING"

    tested = sorted({(r["feature"], kind(r)) for r in node_rows if kind(r)})
    names = {test: f"__value_{i}" for i, test in enumerate(tested)}
    read = lambda ref_of: [f"CAST({ref_of(f)} AS {k}) AS {names[f, k]}" for f, k in tested]
    missing = df.sparkSession.range(1).selectExpr("id", *read(fills.get)).toArrow().to_batches()[0]

    def passes(rows: pa.RecordBatch) -> dict[int, dict[int, np.ndarray | bool]]:
        numbers = {f: rows.column(names[f, k]).to_numpy(zero_copy_only=False) for f, k in tested if k == "DOUBLE"}

        def test(node: dict) -> np.ndarray | bool:
            if kind(node) is None:
                return False
            if kind(node) == "DOUBLE":
                return numbers[node["feature"]] <= node["threshold"]
            listed = pa.array(node["left_categories"], pa.string())
            return pc.is_in(rows.column(names[node["feature"], "STRING"]), value_set=listed, skip_nulls=True).to_numpy(zero_copy_only=False)

        return {t: {i: test(n) for i, n in tree.items()} for t, tree in forest.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        absent = {t: {i: bool(np.all(p)) for i, p in found.items()} for t, found in passes(missing).items()}
        for batch in batches:
            present = passes(batch)
            whole = {t: np.broadcast_to(weights[t] * tree_values(tree, present[t]), batch.num_rows) for t, tree in forest.items()}
            margin = sum(whole.values(), np.zeros(batch.num_rows))
            some = np.flatnonzero(margin > above)
            without = np.zeros((len(some), len(features)))
            for at, f in enumerate(features):
                for t, tree in forest.items():
                    if t in testing[f]:
                        own = {i: absent[t][i] if n["feature"] == f else p[some] if isinstance(p := present[t][i], np.ndarray) else p for i, n in tree.items()}
                        without[:, at] += weights[t] * tree_values(tree, own)
                    else:
                        without[:, at] += whole[t][some]
            ends = pa.array(np.arange(len(some) + 1) * len(features), pa.int32())
            columns = [batch.column(c).take(pa.array(some)) for c in keep]
            columns += [pa.array(margin[some]), pa.ListArray.from_arrays(ends, pa.array(without.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "margin", "__without"])

    rows = df.selectExpr(*map(col_ref, keep), *read(col_ref))
    schema = T.StructType([*rows.select(*map(col_ref, keep)).schema.fields, T.StructField("margin", T.DoubleType()), T.StructField("__without", T.ArrayType(T.DoubleType()))])
    each = rows.mapInArrow(score, schema).selectExpr(*map(col_ref, keep), "margin", "posexplode(__without) AS (__at, margin_without)")
    column_name = f"get(array({', '.join(map(sql_string, features)) or 'NULL'}), __at) AS column_name"
    return each.selectExpr(*map(col_ref, keep), "margin", column_name, "margin_without")


def margin_expression(node_rows: list[dict], ref_of=None) -> Column:
    return F.expr(margin_sql(node_rows, ref_of))


def score_columns(margin: Column) -> dict[str, Column]:
    """Margin, class probabilities ``[1 - p, p]`` with ``p = 1/(1+exp(-2m))``, and prediction."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
    return {
        "margin": margin,
        "probability": F.array(F.lit(1.0) - p, p),
        "prediction": F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    }


def score_with_nodes(df: DataFrame, node_rows: list[dict], ref_of=None) -> DataFrame:
    """Add ``margin``, ``probability`` (array) and ``prediction`` from a node table."""
    m = "__margin"
    with_margin = df.selectExpr("*", f"{margin_sql(node_rows, ref_of)} AS {m}")
    cols = score_columns(F.col(m))
    return with_margin.select(*[F.col(col_ref(c)) for c in df.columns], *[c.alias(n) for n, c in cols.items()])
