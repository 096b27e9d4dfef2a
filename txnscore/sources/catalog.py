"""Catalog tables: create the prediction table, append to it and read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnscore.schema import col_ref


def qualified(database: str, table: str) -> str:
    return f"{col_ref(database)}.{col_ref(table)}"


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    location: str | None = None,
    database_location: str | None = None,
    file_format: str = "parquet",
) -> str:
    """Create the database and the table if absent; an existing table keeps its rows."""
    db_loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {col_ref(database)}{db_loc}")
    name = qualified(database, table)
    columns = ", ".join(f"{col_ref(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {file_format}{loc}")
    return name


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns as rows: position from 0, name and Spark type name."""
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def conform_to_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of the table in its order and types; extras dropped, missing as null."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        cast = "CAST" if isinstance(f.dataType, T.ArrayType) or f.name not in present else "TRY_CAST"
        value = col_ref(f.name) if f.name in present else "NULL"
        cols.append(f"{cast}({value} AS {f.dataType.simpleString()}) AS {col_ref(f.name)}")
    return df.selectExpr(*cols)


def append_rows(spark: SparkSession, df: DataFrame, name: str, sort_key: str | None = None) -> None:
    """Append rows to a table after matching its columns; no deduplication.

    Rows are sorted by ``sort_key`` inside each task, so each file's min/max
    statistics stay narrow and later key filters can skip files.
    """
    target = spark.table(name).schema
    out = conform_to_table(df, target)
    if sort_key:
        out = out.sortWithinPartitions(sort_key)
    out.write.insertInto(name)


def scan_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A catalog table by name, or the result of a SQL query."""
    text = name_or_query.strip()
    if " " in text:
        return spark.sql(text)
    return spark.table(text)
