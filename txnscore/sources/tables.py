"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS = "card_txns"
IDENTITY = "txn_identity"
MESSAGES = "txn_messages"
FEATURE_SPEC = "feature_spec"
CATEGORY_CODES = "category_codes"
TREE_NODES = "gbt_nodes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
