"""Checks of raw inputs: row and key defects, and messages that cannot be scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import KEY
from txnscore.functions.messages import INVALID_JSON, MISSING_KEY, NULL_VALUE, payload, reason_column
from txnscore.operators.prepare import drop_exact_repeats
from txnscore.schema import col_ref


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.col("n").cast("bigint")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_checks(df: DataFrame, table: str, key: str = KEY) -> list[DataFrame]:
    """rows, distinct_rows, distinct_keys and repeated_keys of a keyed table.

    Distinct rows are found after hash partitioning on the key, so the
    repeated-key count groups already co-located rows without a new shuffle.
    Nulls compare equal in the whole-row distinct.
    """
    distinct = drop_exact_repeats(df, key)
    per_key = distinct.groupBy(col_ref(key)).agg(F.count(F.lit(1)).alias("versions"))
    return [
        _count(df, table, "rows"),
        _count(distinct, table, "distinct_rows"),
        _count(per_key, table, "distinct_keys"),
        _count(per_key.where(F.col("versions") >= 2), table, "repeated_keys"),
    ]


def message_reason(value: str = "value", key: str = KEY) -> Column:
    """First reason a message cannot be scored, or null; parses the key alone."""
    parsed = payload(F.col(value), T.StructType([T.StructField(key, T.LongType())]))
    return reason_column(F.col(value), parsed, key)


def message_quarantine(messages: DataFrame, value: str = "value", key: str = KEY) -> DataFrame:
    """One row per bad message: ``topic, partition, offset, reason``."""
    return (
        messages.select("topic", "partition", "offset", message_reason(value, key).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def message_checks(messages: DataFrame, table: str, value: str = "value", key: str = KEY) -> list[DataFrame]:
    """rows, null_value, invalid_json, missing_key and replayed of a message table."""
    tagged = messages.select(message_reason(value, key).alias("reason"))
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == NULL_VALUE).alias(NULL_VALUE),
        F.count_if(F.col("reason") == INVALID_JSON).alias(INVALID_JSON),
        F.count_if(F.col("reason") == MISSING_KEY).alias(MISSING_KEY),
    )
    # Each (key, value) group of n messages holds n - 1 replays.
    replays = (
        messages.groupBy("key", value)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("replayed"))
    )
    out = [
        counts.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.col(check).cast("bigint").alias("n"))
        for check in ("rows", NULL_VALUE, INVALID_JSON, MISSING_KEY)
    ]
    out.append(replays.select(F.lit(table).alias("table_name"), F.lit("replayed").alias("check"),
                              F.col("replayed").cast("bigint").alias("n")))
    return out


def input_validation(
    transactions: DataFrame,
    identity: DataFrame,
    messages: DataFrame,
    names: tuple[str, str, str] = ("card_txns", "txn_identity", "txn_messages"),
    key: str = KEY,
) -> DataFrame:
    """Row and key defects of the raw inputs: ``table_name, check, n``."""
    t_name, i_name, m_name = names
    orphans = (
        identity.select(col_ref(key)).distinct().join(transactions.select(col_ref(key)).distinct(), on=key, how="left_anti")
    )
    parts = table_checks(transactions, t_name, key) + table_checks(identity, i_name, key)
    parts.append(_count(orphans, i_name, "orphan_keys"))
    parts += message_checks(messages, m_name, value="value", key=key)
    return _union(parts)
