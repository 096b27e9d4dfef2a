"""Preparation of the raw tables: dedupe, prune, join, split, impute, label, weight."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import KEY, LABEL
from txnscore.functions.hashing import unit_interval
from txnscore.schema import col_ref, is_floating, parse_type, type_name

UNKNOWN = "UNKNOWN"
TRAIN, TEST = "train", "test"
# Unpacked bytes of the rows that one task sorts, and of one value in them.
TASK_BYTES, VALUE_BYTES = 128_000_000, 16
FLAGS = 63  # of one bigint, without its sign


def parts_by_size(*tables: DataFrame) -> int | None:
    """Into how many parts the largest table is dealt so that each fits a task; None if Spark may choose.

    Spark sizes parts by their shuffled bytes. Wide rows with few distinct values are packed so
    well there that a part can take twenty times as much memory.
    """
    parts = max(math.ceil(t.count() * len(t.columns) * VALUE_BYTES / TASK_BYTES) for t in tables)
    return parts if parts > tables[0].sparkSession.sparkContext.defaultParallelism else None


def deal_by_key(df: DataFrame, key: str, parts: int | None) -> DataFrame:
    return df.repartition(*[parts] if parts else [], F.col(col_ref(key)))


def drop_exact_repeats(df: DataFrame, key: str = KEY, parts: int | None = None) -> DataFrame:
    """Keep one copy of each exactly repeated row.

    Rows are first hash-partitioned on the key: equal rows share a key, so the
    whole-row distinct needs no second shuffle, and the result stays
    partitioned on the key for the join that follows.
    """
    return deal_by_key(df, key, parts).dropDuplicates()


def keep_one_per_key(df: DataFrame, key: str = KEY, parts: int | None = None) -> DataFrame:
    """One row of each key, for tables in which rows of one key are copies of each other.

    Unlike ``drop_exact_repeats`` it does not compare whole rows, so columns that nothing
    uses later are never read.
    """
    return deal_by_key(df, key, parts).dropDuplicates([key])


def presence_per_key(df: DataFrame, key: str = KEY, parts: int | None = None) -> DataFrame:
    """One row of each key, with true in the other columns where it has a value, else null.

    Rows are dealt out and compared with these flags packed into a few bigints.
    """
    names = [c for c in df.columns if c != key]
    groups = [names[i:i + FLAGS] for i in range(0, len(names), FLAGS)]
    packed = [" + ".join(f"IF({col_ref(c)} IS NULL, 0L, {1 << bit}L)" for bit, c in enumerate(group)) for group in groups]
    flags = keep_one_per_key(df.selectExpr(col_ref(key), *[f"{sql} AS __flags_{i}" for i, sql in enumerate(packed)]), key, parts)
    return flags.selectExpr(
        col_ref(key),
        *[f"IF(__flags_{i} & {1 << bit}L != 0, TRUE, NULL) AS {col_ref(c)}" for i, group in enumerate(groups) for bit, c in enumerate(group)],
    )


def sparse_columns(df: DataFrame, threshold: float = 0.9, exempt: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    """Columns whose null share is strictly above ``threshold``, found in one pass.

    NaN counts as a value. An empty table has no sparse columns.
    """
    names = [c for c in df.columns if c not in exempt]
    if not names:
        return []
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(col_ref(c)).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    ).first()
    rows = row["__rows"]
    if not rows:
        return []
    return [c for i, c in enumerate(names) if row[f"n{i}"] / rows > threshold]


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.9, exempt: tuple[str, ...] = (KEY, LABEL)
) -> DataFrame:
    """Drop columns that are null on more than ``threshold`` of the rows."""
    return df.drop(*sparse_columns(df, threshold, exempt))


def join_identity(transactions: DataFrame, identity: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join on the shared key, which appears once in the output.

    Both sides grow with the data, so no side is forced into a broadcast;
    adaptive execution may still pick one from runtime sizes.
    """
    return transactions.join(identity, on=key, how="inner")


def with_identity(transactions: DataFrame, identity: DataFrame, key: str = KEY, parts: int | None = None) -> DataFrame:
    """One row of each transaction that has identity rows; the others never reach the sort that finds copies.

    Copies are numbered, which leaves rows as they are. An aggregate would take each of their many
    columns apart.
    """
    kept = deal_by_key(transactions, key, parts).join(identity.select(key), key, "left_semi")
    copy = F.row_number().over(Window.partitionBy(col_ref(key)).orderBy(col_ref(key)))
    return kept.withColumn("__copy", copy).where("__copy = 1").drop("__copy")


def column_roles(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Role of every column: key, label, numeric or categorical, with type and position."""
    rows = []
    for pos, f in enumerate(df.schema.fields):
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "other"
        rows.append((f.name, type_name(f.dataType), role, pos))
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, role string, position int")


def numeric_features(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in (key, label)]


def categorical_features(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in (key, label)]


def select_by_type(df: DataFrame, kind: str, key: str = KEY, label: str = LABEL) -> DataFrame:
    """The numeric, categorical or all feature columns, without key and label."""
    if kind == "numeric":
        cols = numeric_features(df, key, label)
    elif kind == "categorical":
        cols = categorical_features(df, key, label)
    else:
        cols = [c for c in df.columns if c not in (key, label)]
    return df.select(*[F.col(col_ref(c)) for c in cols])


def impute_unknown(df: DataFrame, columns: list[str] | None = None, text: str = UNKNOWN) -> DataFrame:
    """Replace nulls of string columns with ``text``; other values stay as they are."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(columns) & strings if columns is not None else strings
    return df.select(
        *[
            F.coalesce(F.col(col_ref(c)), F.lit(text)).alias(c) if c in targets else F.col(col_ref(c))
            for c in df.columns
        ]
    )


def fill_numbers(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Fill null and NaN of numeric columns; an int column gets the value truncated toward zero."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in df.columns:
        ref = F.col(col_ref(c))
        if c in values and values[c] is not None and isinstance(types[c], T.NumericType):
            v = values[c]
            if is_floating(types[c]):
                ref = F.when(ref.isNull() | F.isnan(ref), F.lit(float(v)).cast(types[c])).otherwise(ref)
            else:
                ref = F.coalesce(ref, F.lit(int(v)).cast(types[c]))
            cols.append(ref.alias(c))
        else:
            cols.append(ref)
    return df.select(*cols)


def mean_values(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of each column over non-null, non-NaN values, in one aggregate."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(col_ref(c))
        if is_floating(types[c]):
            v = F.when(~F.isnan(v), v)
        aggs.append(F.avg(v).alias(f"m{i}"))
    row = df.agg(*aggs).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def impute_mean(df: DataFrame, columns: list[str] | None = None, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Fill numeric nulls and NaN with the column mean; all-null columns stay null."""
    cols = columns if columns is not None else numeric_features(df, key, label)
    means = mean_values(df, cols)
    return fill_numbers(df, {c: m for c, m in means.items() if m is not None})


def impute_sentinel(
    df: DataFrame, columns: list[str] | None = None, value: float = -1.0, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Fill numeric columns that hold no value at all with ``value``."""
    cols = columns if columns is not None else numeric_features(df, key, label)
    means = mean_values(df, cols)
    return fill_numbers(df, {c: value for c, m in means.items() if m is None})


def label_projection(df: DataFrame, features: list[str], key: str = KEY, label: str = LABEL) -> DataFrame:
    """Key, features and the target cast to a double ``label``."""
    return df.select(
        F.col(col_ref(key)), *[F.col(col_ref(c)) for c in features], F.col(col_ref(label)).cast("double").alias("label")
    )


def label_filter(df: DataFrame, label: str = "label", value: int = 1) -> DataFrame:
    """Rows of one class."""
    return df.where(F.col(col_ref(label)) == value)


def class_weight_value(df: DataFrame, label: str = LABEL) -> float:
    """Normal rows divided by fraud rows over the whole input; raises without fraud rows."""
    row = df.agg(
        F.count_if(F.col(col_ref(label)) == 1).alias("pos"), F.count_if(F.col(col_ref(label)) == 0).alias("neg")
    ).first()
    if not row["pos"]:
        raise ValueError("class weight needs at least one fraud row; the input has none")
    return row["neg"] / row["pos"]


def with_class_weight(df: DataFrame, weight: float, label: str = "label", out: str = "classWeight") -> DataFrame:
    """Weight ``weight`` for label 1 and 1.0 for other rows."""
    return df.withColumn(out, F.when(F.col(col_ref(label)) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))


def split_column(key: str = KEY, seed: int = 42, train_fraction: float = 0.8):
    """``train`` or ``test`` from a seeded hash of the key, independent of partitioning."""
    return F.when(unit_interval(key, seed) < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def train_test_split(df: DataFrame, key: str = KEY, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Add a ``split`` column; rows with equal keys always land together."""
    return df.withColumn("split", split_column(key, seed, train_fraction))


def bernoulli_sample(df: DataFrame, fraction: float, key: str = KEY, seed: int = 42) -> DataFrame:
    """Keep each key with probability ``fraction``, repeatably.

    The hash is salted apart from the split's, so a sample of the train split
    keeps the requested share of it. Samples of growing fractions are nested.
    """
    return df.where(unit_interval(key, seed, salt="sample") < F.lit(float(fraction)))


def conform_schema(df: DataFrame, catalogue: list[tuple[str, str]]) -> DataFrame:
    """Match a column catalogue of ``(name, type name)`` in names, order and types.

    Missing columns become null, extra columns are dropped, and a value that
    does not convert becomes null. An unknown type name means string.
    """
    present = set(df.columns)
    cols = []
    for name, tname in catalogue:
        dt = parse_type(tname)
        if name in present:
            cols.append(F.col(col_ref(name)).try_cast(dt).alias(name))
        else:
            cols.append(F.lit(None).cast(dt).alias(name))
    return df.select(*cols)
