"""Batch reports and jobs over a data folder of ``<table>.parquet`` files.

Each function takes a Spark session and the data folder and returns a
DataFrame. Working files go to fresh folders under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnscore import KEY, LABEL
from txnscore.functions.messages import json_encode, message_key, json_value
from txnscore.functions.vectors import probability_array as vector_array
from txnscore.operators import encoding, evaluation, prepare, profile, validation
from txnscore.operators.pipeline import ScoringPipeline
from txnscore.plans import training
from txnscore.plans.prepare import dedupe_and_join, prepare_job, raw_inputs
from txnscore.scratch import new_folder
from txnscore.sources import catalog, files, tables, topic

# Features of the fixed-list assembly, in order.
ASSEMBLE_SKIP_FEATURES = [
    "TransactionDT", "TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2",
    "C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "C9", "C10", "C11", "C12", "C13", "C14", "D1",
]
PREVIEW_COLUMNS = ["TransactionID", "TransactionAmt", "ProductCD", "isFraud"]
TOP_N = 20


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def frozen_pipeline(spark: SparkSession, data_dir: str) -> ScoringPipeline:
    """The saved pipeline held in the folder's spec, codes and node tables."""
    return ScoringPipeline.from_tables(
        tables.read_table(spark, data_dir, tables.FEATURE_SPEC),
        tables.read_table(spark, data_dir, tables.CATEGORY_CODES),
        tables.read_table(spark, data_dir, tables.TREE_NODES),
    )


# -- profiles -------------------------------------------------------------------
def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    return profile.table_shape({"card_txns": t, "txn_identity": i, "joined": prepare.join_identity(t, i)})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    return profile.null_profiles({"card_txns": t, "txn_identity": i})


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    return profile.sparse_column_report({"card_txns": t, "txn_identity": i}, 0.9, exempt=(KEY, LABEL))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return profile.column_means(t, exclude=(KEY, LABEL))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return profile.class_balance(t, LABEL)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    cat = profile.column_catalog(t)
    profile.export_catalog(cat, new_folder(spark, "catalog"))
    return cat


def schema_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Column names and types of the prepared table and of the model's feature vector.

    Each stage's catalogue is also written below ``path``, as CSV and as a JSON list of names.
    Only the tables' columns matter from here on, so no row is assembled.
    """
    path = path or new_folder(spark, "schemas")
    prepared = prepare_job(*raw_inputs(spark, data_dir)).limit(0)
    features = encoding.assemble(prepared, [c for c in prepared.columns if c not in (KEY, LABEL)], keep_invalid=True).select("features")
    stages = []
    for stage, table in (("prepared", prepared), ("features", features)):
        columns = profile.column_catalog(table).select("column_name", "data_type")
        profile.export_catalog(columns, f"{path}/{stage}")
        stages.append(columns.select(F.lit(stage).alias("stage"), "column_name", "data_type"))
    return stages[0].unionByName(stages[1])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return profile.preview(t, PREVIEW_COLUMNS, 5, KEY)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    m = tables.read_table(spark, data_dir, tables.MESSAGES)
    return validation.input_validation(t, i, m)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.message_quarantine(tables.read_table(spark, data_dir, tables.MESSAGES))


# -- preparation ----------------------------------------------------------------
def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    return prepare.column_roles(prepare.join_identity(t, i))


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    _, i = raw_inputs(spark, data_dir)
    return prepare.impute_unknown(i)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with numeric features filled by their mean."""
    return prepare.impute_mean(prepare_job(*raw_inputs(spark, data_dir)))


def impute_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with all-null numeric features filled by -1."""
    return prepare.impute_sentinel(prepare_job(*raw_inputs(spark, data_dir)))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that survive sparse-column pruning, per table, in table order."""
    t, i = raw_inputs(spark, data_dir)
    rows = []
    for name, df in (("card_txns", t), ("txn_identity", i)):
        kept = prepare.drop_sparse_columns(df, 0.9, exempt=(KEY, LABEL))
        rows += [(name, c, p) for p, c in enumerate(kept.columns)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.join_identity(*raw_inputs(spark, data_dir))


def prepare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_job(*raw_inputs(spark, data_dir))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    w = prepare.class_weight_value(t, LABEL)
    rows = t.select(F.col(KEY), F.col(LABEL).cast("double").alias("label"))
    return prepare.with_class_weight(rows, w)


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return prepare.label_projection(t, ["TransactionAmt", "ProductCD"])


def label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return prepare.label_filter(prepare.label_projection(t, ["TransactionAmt"]))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return prepare.train_test_split(t.select(KEY)).select(KEY, "split")


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split keys kept by a 20% hash sample."""
    t, _ = raw_inputs(spark, data_dir)
    train = prepare.train_test_split(t.select(KEY)).where(F.col("split") == prepare.TRAIN)
    return prepare.bernoulli_sample(train, 0.2).select(KEY)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = dedupe_and_join(*raw_inputs(spark, data_dir))
    s = prepare.train_test_split(joined.select(KEY, LABEL))
    agg = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_fraud")
    )
    return agg.select(
        "split",
        F.col("n_rows").cast("bigint"),
        F.col("n_fraud").cast("bigint"),
        F.try_divide(F.col("n_fraud").cast("double"), F.col("n_rows").cast("double")).alias("fraud_share"),
        F.when(F.col("split") == prepare.TRAIN,
               F.try_divide((F.col("n_rows") - F.col("n_fraud")).cast("double"), F.col("n_fraud").cast("double")))
        .alias("weight"),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows brought to the prediction table's layout from the spec table."""
    pipe = frozen_pipeline(spark, data_dir)
    scored = pipe.transform(dedupe_and_join(*raw_inputs(spark, data_dir)))
    spec = [(r["column_name"], r["sink_type"]) for r in pipe._spec_rows()]
    return prepare.conform_schema(scored, spec)


# -- encoding -------------------------------------------------------------------
def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = training.split_rows(prepare_job(*raw_inputs(spark, data_dir)))
    return train


def fit_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train_rows(spark, data_dir)
    feats = [c for c in train.columns if c not in (KEY, LABEL)]
    return encoding.fit_fill_values(train, feats)


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train_rows(spark, data_dir)
    strings = prepare.categorical_features(train)
    filled = prepare.impute_unknown(train, strings)
    return encoding.fit_vocabularies(filled, strings)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with each categorical column replaced by its frequency rank."""
    joined = prepare.impute_unknown(prepare_job(*raw_inputs(spark, data_dir)))
    strings = prepare.categorical_features(joined)
    vocab = encoding.fit_vocabularies(joined, strings)
    coded = encoding.encode_categories(joined, encoding.Vocabularies.of(vocab.persist(StorageLevel.MEMORY_AND_DISK)), strings)
    return coded.select(KEY, *strings)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = training.prepare_training(prepare_job(*raw_inputs(spark, data_dir)), persist=False)
    return prep.train.select(KEY, vector_array("features").alias("features"), "label", "classWeight")


def assemble_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return encoding.assemble_skip(t, ASSEMBLE_SKIP_FEATURES)


def assemble_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    pipe = frozen_pipeline(spark, data_dir)
    numeric = set(prepare.numeric_features(t, key=KEY, label=LABEL))
    feats = [c for c in pipe.feature_names() if c in numeric]
    return encoding.assemble_keep(t, feats)


# -- scoring with the saved pipeline --------------------------------------------
def _frozen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = frozen_pipeline(spark, data_dir)
    rows = dedupe_and_join(*raw_inputs(spark, data_dir))
    return pipe.predict(rows, keep=(LABEL,))


def gbt_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frozen_scores(spark, data_dir).select(KEY, "margin", "probability", "prediction")


def probability_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the joined rows, as classifiers return them in a vector, as a plain array."""
    scored = _frozen_scores(spark, data_dir).select(KEY, array_to_vector("probability").alias("probability"))
    return scored.select(KEY, vector_array("probability").alias("probability"))


def frozen_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact PR-AUC of the saved model on the labelled joined rows.

    The evaluation reads the (score, label) pairs several times, so those two
    narrow columns are persisted once instead of scoring the rows again.
    """
    scored = _frozen_scores(spark, data_dir).select(evaluation.p_fraud().alias("p"), F.col(LABEL))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        agg = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos")).first()
        auc = evaluation.pr_auc(scored, "p", LABEL) if agg["pos"] else None
    finally:
        scored.unpersist()
    return _one_row(spark, "n_rows bigint, n_fraud bigint, pr_auc double", (agg["n"], agg["pos"], auc))


def _top_risk(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest fraud probabilities, ties by key; a per-task top-n, then one merge."""
    top = scored.orderBy(F.col("p_fraud").desc(), F.col(KEY).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("p_fraud").desc(), F.col(KEY).asc()))
    return top.select(rank.cast("int").alias("rank"), KEY, "p_fraud", F.col(LABEL).cast("int").alias(LABEL))


def top_risk_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _frozen_scores(spark, data_dir).select(KEY, evaluation.p_fraud().alias("p_fraud"), LABEL)
    return _top_risk(scored)


def top_risk_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riskiest rows of the test split under a model trained on the train split."""
    joined = prepare_job(*raw_inputs(spark, data_dir))
    result = training.train_pipeline(spark, joined, evaluate=False)
    _, test_raw = training.split_rows(joined)
    scored = result.pipeline.predict(test_raw, keep=(LABEL,))
    result.prepared.unpersist()
    return _top_risk(scored.select(KEY, evaluation.p_fraud().alias("p_fraud"), LABEL))


# -- training -------------------------------------------------------------------
def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    result = training.train_pipeline(spark, prepare_job(*raw_inputs(spark, data_dir)), evaluate=False)
    result.prepared.unpersist()
    return result.pipeline.nodes


def train_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, evaluate and save the whole pipeline; also write the prepared stage's catalogue."""
    joined = prepare_job(*raw_inputs(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    path = model_path or new_folder(spark, "pipeline")
    profile.export_catalog(profile.column_catalog(joined), f"{path}/catalog_prepared")
    result = training.train_pipeline(spark, joined)
    result.pipeline.save(path, overwrite=True)
    result.prepared.unpersist()
    return result.metrics


def learning_curve(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """PR-AUC over growing samples; the pipeline fitted on the whole train split is saved to ``model_path``."""
    prep = training.prepare_training(prepare_job(*raw_inputs(spark, data_dir)))
    table, model = training.learning_curve(spark, prep)
    training.to_pipeline(spark, prep, model).save(model_path or new_folder(spark, "pipeline"), overwrite=True)
    prep.unpersist()
    return table


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return _one_row(spark, "pr_auc double", (evaluation.pr_auc(t, "TransactionAmt", LABEL, num_bins=0),))


def pr_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return _one_row(spark, "pr_auc double", (evaluation.pr_auc(t, "TransactionAmt", LABEL, num_bins=1000),))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pipeline twice to one path, the second over the first, and load its trees back."""
    pipe = frozen_pipeline(spark, data_dir)
    path = new_folder(spark, "saved-pipeline")
    pipe.save(path, overwrite=True)
    pipe.save(path, overwrite=True)
    loaded = ScoringPipeline.load(spark, path)
    if loaded.feature_names() != pipe.feature_names():
        raise AssertionError("loaded feature order differs from the saved one")
    if loaded.codes.exceptAll(pipe.codes).count() or pipe.codes.exceptAll(loaded.codes).count():
        raise AssertionError("loaded vocabularies differ from the saved ones")
    return loaded.nodes


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rows with the pipeline and with its saved and reloaded copy, in one pass."""
    pipe = frozen_pipeline(spark, data_dir)
    path = new_folder(spark, "saved-pipeline")
    pipe.save(path, overwrite=True)
    loaded = ScoringPipeline.load(spark, path)
    rows = dedupe_and_join(*raw_inputs(spark, data_dir))
    def p(m):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m))

    both = rows.select(F.col(LABEL), p(pipe.margin_on_raw(rows)).alias("before"), p(loaded.margin_on_raw(rows)).alias("after"))
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        agg = both.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.abs(F.col("before") - F.col("after")) > 1e-12).alias("bad")
        ).first()
        before = evaluation.pr_auc(both, "before", LABEL)
        after = evaluation.pr_auc(both, "after", LABEL)
    finally:
        both.unpersist()
    return _one_row(spark, "n_rows bigint, n_mismatch bigint, pr_auc_before double, pr_auc_after double",
                    (agg["n"], agg["bad"], before, after))


# -- files, messages and tables ---------------------------------------------------
def csv_export(spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = True) -> DataFrame:
    _, i = raw_inputs(spark, data_dir)
    out = files.csv_export(i, path or new_folder(spark, "csv"), overwrite=overwrite)
    return files.csv_scan(spark, out, schema=i.schema)


def csv_scan_infer(spark: SparkSession, data_dir: str, path: str | None = None, schema: StructType | None = None) -> DataFrame:
    """The CSV files at ``path`` with inferred types, or with those of ``schema``.

    Without a path, the identity table is written as CSV and read back.
    """
    if path is None:
        path = files.csv_export(raw_inputs(spark, data_dir)[1], new_folder(spark, "csv"))
    return files.csv_scan(spark, path, schema=schema)


def merge_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Join the two tables without cleaning, write one CSV folder, and read it back with inferred types."""
    t, i = raw_inputs(spark, data_dir)
    out = files.csv_export(prepare.join_identity(t, i), path or new_folder(spark, "merged"), overwrite=True)
    return files.csv_scan(spark, out, infer=True)


def json_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return json_encode(t, KEY)


def message_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return t.select(KEY, message_key(KEY).alias("key"))


def _publish_and_read(spark: SparkSession, rows: DataFrame, target: str | None) -> DataFrame:
    messages = rows.select(message_key(KEY).alias("key"), json_value(rows).alias("value"))
    out = target or new_folder(spark, "topic")
    topic.publish(messages, out)
    return spark.read.parquet(out).select("key", "value")


def topic_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    t, _ = raw_inputs(spark, data_dir)
    return _publish_and_read(spark, t.drop(LABEL), target)


def publish_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    t, i = raw_inputs(spark, data_dir)
    return _publish_and_read(spark, prepare.join_identity(t, i).drop(LABEL), target)


def table_create(spark: SparkSession, data_dir: str, database: str = "scoring", table: str = "predictions") -> DataFrame:
    pipe = frozen_pipeline(spark, data_dir)
    name = catalog.create_table(spark, database, table, pipe.sink_schema(), location=new_folder(spark, "table"))
    return catalog.table_columns(spark, name)


def table_append(spark: SparkSession, data_dir: str, database: str = "scoring", table: str = "scored") -> DataFrame:
    """Score the joined rows, append them to a fresh prediction table, and read the table back."""
    pipe = frozen_pipeline(spark, data_dir)
    name = catalog.create_table(spark, database, f"{table}_{new_folder(spark, 't').rsplit('-', 1)[1]}",
                                pipe.sink_schema(), location=new_folder(spark, "table"))
    catalog.append_rows(spark, pipe.transform(dedupe_and_join(*raw_inputs(spark, data_dir))), name, sort_key=KEY)
    return catalog.scan_table(spark, name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted fraud counts of an appended table, read with SQL."""
    table = table_append(spark, data_dir)
    view = "scored_" + new_folder(spark, "v").rsplit("-", 1)[1]
    table.createOrReplaceTempView(view)
    return catalog.scan_table(spark, f"SELECT prediction, COUNT(*) AS n_rows FROM {view} GROUP BY prediction")


# -- reference SQL ----------------------------------------------------------------
# Each constant states, over the raw tables registered as views under their own
# names, what the query of the same name returns. The tests compare the two.

TABLE_SHAPE_SQL = """
WITH cols AS (
  SELECT table_name, COUNT(*) AS n FROM information_schema.columns
  WHERE table_name IN ('card_txns', 'txn_identity') GROUP BY table_name
)
SELECT 'card_txns' AS table_name, (SELECT COUNT(*) FROM card_txns) AS n_rows,
       (SELECT n FROM cols WHERE table_name = 'card_txns') AS n_columns
UNION ALL
SELECT 'txn_identity', (SELECT COUNT(*) FROM txn_identity), (SELECT n FROM cols WHERE table_name = 'txn_identity')
UNION ALL
SELECT 'joined', (SELECT COUNT(*) FROM card_txns JOIN txn_identity USING (TransactionID)),
       (SELECT SUM(n) - 1 FROM cols)
"""

NULL_PROFILE_SQL = """
WITH t_rows AS (SELECT COUNT(*) AS r FROM card_txns),
i_rows AS (SELECT COUNT(*) AS r FROM txn_identity),
t AS (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM card_txns)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count),
i AS (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM txn_identity)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT 'card_txns' AS table_name, column_name, null_count, null_count * 1.0 / NULLIF(r, 0) AS null_share
FROM t, t_rows
UNION ALL
SELECT 'txn_identity', column_name, null_count, null_count * 1.0 / NULLIF(r, 0) FROM i, i_rows
"""

SPARSE_COLUMN_REPORT_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL})
SELECT table_name, column_name, null_count, null_share,
       COALESCE(null_share > 0.9 AND column_name NOT IN ('TransactionID', 'isFraud'), FALSE) AS dropped
FROM p
"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE isFraud = 1) AS n_fraud FROM card_txns)
SELECT n_rows, n_fraud, n_rows - n_fraud AS n_normal,
       100.0 * n_fraud / NULLIF(n_rows, 0) AS pct_fraud,
       100.0 * (n_rows - n_fraud) / NULLIF(n_rows, 0) AS pct_normal,
       (n_rows - n_fraud) * 1.0 / NULLIF(n_fraud, 0) AS ratio
FROM c
"""

CLASS_WEIGHT_SQL = """
WITH w AS (
  SELECT COUNT(*) FILTER (WHERE isFraud = 0) * 1.0 / COUNT(*) FILTER (WHERE isFraud = 1) AS w FROM card_txns
)
SELECT TransactionID, CAST(isFraud AS DOUBLE) AS label,
       CASE WHEN isFraud = 1 THEN w.w ELSE 1.0 END AS classWeight
FROM card_txns, w
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT TransactionID,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(TransactionID AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM card_txns
"""

SPLIT_CLASS_BALANCE_SQL = """
WITH j AS (
  SELECT t.TransactionID, t.isFraud FROM (SELECT DISTINCT * FROM card_txns) t
  JOIN (SELECT DISTINCT * FROM txn_identity) i USING (TransactionID)
), s AS (
  SELECT isFraud,
         CASE WHEN ('0x' || substr(md5('42:' || CAST(TransactionID AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM j
)
SELECT split, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       COUNT(*) FILTER (WHERE isFraud = 1) * 1.0 / COUNT(*) AS fraud_share,
       CASE WHEN split = 'train' THEN (COUNT(*) - COUNT(*) FILTER (WHERE isFraud = 1)) * 1.0
            / NULLIF(COUNT(*) FILTER (WHERE isFraud = 1), 0) END AS weight
FROM s GROUP BY split
"""

PREVIEW_SQL = """
SELECT TransactionID, TransactionAmt, ProductCD, isFraud FROM card_txns ORDER BY TransactionID LIMIT 5
"""

ASSEMBLE_SKIP_SQL = """
SELECT TransactionID,
  [CAST(TransactionDT AS DOUBLE), TransactionAmt, CAST(card1 AS DOUBLE), card2, card3, card5, addr1, addr2,
   C1, C2, C3, C4, C5, C6, C7, C8, C9, C10, C11, C12, C13, C14, D1] AS features
FROM card_txns
WHERE TransactionDT IS NOT NULL AND TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt)
  AND card1 IS NOT NULL
  AND COALESCE(NOT isnan(card2) AND NOT isnan(card3) AND NOT isnan(card5) AND NOT isnan(addr1)
      AND NOT isnan(addr2) AND NOT isnan(C1) AND NOT isnan(C2) AND NOT isnan(C3) AND NOT isnan(C4)
      AND NOT isnan(C5) AND NOT isnan(C6) AND NOT isnan(C7) AND NOT isnan(C8) AND NOT isnan(C9)
      AND NOT isnan(C10) AND NOT isnan(C11) AND NOT isnan(C12) AND NOT isnan(C13) AND NOT isnan(C14)
      AND NOT isnan(D1), FALSE)
"""

PR_AUC_SQL = evaluation.PR_AUC_SQL
