"""The prepare job: the raw tables cleaned, pruned and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore import KEY, LABEL
from txnscore.operators.prepare import drop_exact_repeats, join_identity, parts_by_size, presence_per_key, sparse_columns, with_identity
from txnscore.sources.tables import IDENTITY, TRANSACTIONS, read_table


def raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, TRANSACTIONS), read_table(spark, data_dir, IDENTITY)


def parts_to_join(transactions: DataFrame, identity: DataFrame) -> int:
    """Into how many parts both tables are dealt.

    Each part of rows with so many columns has a high fixed cost, and cached rows keep their
    parts, so small tables get no more parts than tasks can run.
    """
    return parts_by_size(transactions, identity) or transactions.sparkSession.sparkContext.defaultParallelism


def dedupe_and_join(transactions: DataFrame, identity: DataFrame, key: str = KEY) -> DataFrame:
    """Both tables without exact repeated rows, inner joined on the key.

    Transactions of one key are copies of each other. Identity rows of one key can
    differ in any column, so they are compared whole.
    """
    parts = parts_to_join(transactions, identity)
    i = drop_exact_repeats(identity, key, parts)
    return join_identity(with_identity(transactions, identity, key, parts), i, key)


def prepare_job(
    transactions: DataFrame,
    identity: DataFrame,
    threshold: float = 0.9,
    key: str = KEY,
    label: str = LABEL,
) -> DataFrame:
    """Steps 1-3 of preparation.

    1. Drop exact repeated rows of each table.
    2. Drop each table's sparse columns (null share above ``threshold``),
       before the join and without looking at labels; key and label stay.
    3. Inner join on the key; a transaction without identity rows is dropped,
       and one with two identity rows gives two rows.

    Nothing is written. One pass finds the sparse columns of each table, for which
    transactions are shuffled as flags instead of values. The rows returned are read
    from the tables with the columns that their user needs.
    """
    exempt, parts = (key, label), parts_to_join(transactions, identity)
    t_sparse = sparse_columns(presence_per_key(transactions, key, parts), threshold, exempt)
    i = drop_exact_repeats(identity, key, parts)
    t = with_identity(transactions.drop(*t_sparse), identity, key, parts)
    return join_identity(t, i.drop(*sparse_columns(i, threshold, exempt)), key)
