"""Profiles of tables: shape, nulls, means, class balance, catalogue, preview.

Every profile is one global aggregate per table: partial aggregates run in
each task and only one row per task is shuffled, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.schema import col_ref, is_floating, type_name


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table: ``table_name, n_rows, n_columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_form(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per column name from a one-row aggregate holding ``<field>_<i>`` cells."""
    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            *[F.col(f"{alias}_{i}").alias(out) for out, alias in fields.items()],
        )
        for i, n in enumerate(names)
    ]
    keep = [c for c in wide.columns if not any(c.startswith(a + "_") for a in fields.values())]
    return wide.select(*keep, F.inline(F.array(*structs)))


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Null count and share of every column. NaN and empty text are values.

    The share is null for an empty table.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(col_ref(c)).isNull()).alias(f"nc_{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    out = _long_form(wide, names, {"null_count": "nc"})
    out = out.select(
        *([F.lit(table_name).alias("table_name")] if table_name is not None else []),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("__rows").cast("double")).alias("null_share"),
    )
    return out


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sparse_column_report(
    tables: dict[str, DataFrame], threshold: float = 0.9, exempt: tuple[str, ...] = ()
) -> DataFrame:
    """Null profile of each table and whether sparse-column pruning drops the column.

    A column is dropped when its null share is strictly above ``threshold``
    and it is not exempt (the key and the label).
    """
    prof = null_profiles(tables)
    dropped = (F.col("null_share") > F.lit(threshold)) & ~F.col("column_name").isin(list(exempt))
    return prof.select("*", F.coalesce(dropped, F.lit(False)).alias("dropped"))


def column_means(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Mean and value count of every numeric column, ignoring nulls and NaN.

    The mean is null for a column with no values.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    aggs = []
    for i, f in enumerate(fields):
        v = F.col(col_ref(f.name))
        if is_floating(f.dataType):
            v = F.when(~F.isnan(v), v)
        aggs += [F.avg(v).cast("double").alias(f"mean_{i}"), F.count(v).alias(f"nv_{i}")]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, mean double, n_values bigint")
    wide = df.agg(*aggs)
    return _long_form(wide, [f.name for f in fields], {"mean": "mean", "n_values": "nv"}).select(
        "column_name", "mean", F.col("n_values").cast("bigint").alias("n_values")
    )


def class_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Class counts, percentages and the normal-to-fraud ratio of a 0/1 label."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(col_ref(label)) == 1).alias("n_fraud")
    )
    n_rows = F.col("n_rows").cast("double")
    return agg.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_fraud").cast("bigint").alias("n_fraud"),
        (F.col("n_rows") - F.col("n_fraud")).cast("bigint").alias("n_normal"),
        (F.try_divide(F.col("n_fraud").cast("double"), n_rows) * 100.0).alias("pct_fraud"),
        (F.try_divide((F.col("n_rows") - F.col("n_fraud")).cast("double"), n_rows) * 100.0).alias("pct_normal"),
        F.try_divide((F.col("n_rows") - F.col("n_fraud")).cast("double"), F.col("n_fraud").cast("double")).alias(
            "ratio"
        ),
    )


def _vector_slots(field: T.StructField) -> list[str] | None:
    """Slot names of a vector column from its ML attribute metadata."""
    attr = (field.metadata or {}).get("ml_attr")
    if not attr:
        return None
    if "attrs" in attr:
        slots = {}
        for group in attr["attrs"].values():
            for a in group:
                slots[a["idx"]] = a.get("name", f"{field.name}_{a['idx']}")
        n = attr.get("num_attrs", len(slots))
        return [slots.get(i, f"{field.name}_{i}") for i in range(n)]
    if "num_attrs" in attr:
        return [f"{field.name}_{i}" for i in range(attr["num_attrs"])]
    return None


def column_catalog(df: DataFrame, helper_prefix: str = "__") -> DataFrame:
    """One row per column, sorted by name in code-point order.

    ``column_name``, ``data_type`` (Spark's type name), ``position`` (0-based
    place in the table) and ``non_null``. A vector column with slot metadata
    is listed slot by slot as doubles. Columns named with ``helper_prefix``
    are the job's own helpers and are left out.
    """
    from pyspark.ml.linalg import VectorUDT

    entries = []  # (name, type name, position, expression for non-null count)
    for pos, f in enumerate(df.schema.fields):
        if f.name.startswith(helper_prefix):
            continue
        slots = _vector_slots(f) if isinstance(f.dataType, VectorUDT) else None
        if slots:
            for s in slots:
                entries.append((s, "double", pos, F.count(F.col(col_ref(f.name)))))
        else:
            entries.append((f.name, type_name(f.dataType), pos, F.count(F.col(col_ref(f.name)))))
    wide = df.agg(*[e[3].alias(f"nn_{i}") for i, e in enumerate(entries)])
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(tname).alias("data_type"),
            F.lit(pos).cast("int").alias("position"),
            F.col(f"nn_{i}").cast("bigint").alias("non_null"),
        )
        for i, (name, tname, pos, _) in enumerate(entries)
    ]
    return wide.select(F.inline(F.array(*structs))).orderBy(F.col("column_name").cast("binary"))


def export_catalog(catalog: DataFrame, folder: str) -> dict[str, str]:
    """Write the catalogue as CSV and the sorted column names as one JSON list."""
    csv_path = f"{folder.rstrip('/')}/catalog_csv"
    json_path = f"{folder.rstrip('/')}/fields_json"
    catalog.coalesce(1).write.mode("overwrite").option("header", "true").csv(csv_path)
    names = catalog.agg(F.to_json(F.sort_array(F.collect_list("column_name"))).alias("value"))
    names.coalesce(1).write.mode("overwrite").text(json_path)
    return {"csv": csv_path, "json": json_path}


def preview(df: DataFrame, columns: list[str], n: int = 5, key: str = "TransactionID") -> DataFrame:
    """The ``n`` rows with the smallest key, ascending, showing chosen columns.

    Spark plans this as a per-task top-n followed by one merge of n rows per
    task, so no full sort takes place.
    """
    return df.select(*[F.col(col_ref(c)) for c in columns]).orderBy(F.col(col_ref(key)).asc()).limit(n)
