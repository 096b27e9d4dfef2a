"""Feature encoding: fill values, category vocabularies, codes and vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import KEY, LABEL
from txnscore.functions.vectors import probability_array
from txnscore.operators.prepare import UNKNOWN
from txnscore.operators.ranking import rank_rows
from txnscore.schema import col_ref, is_floating, is_integral

# Vocabularies of up to this many codes and bytes are written into the plan as lists;
# longer ones are joined, and broadcast up to the larger number of bytes.
LISTED_CODES, LISTED_BYTES = 1000, 100_000
BROADCAST_BYTES = 8_000_000
BYTES_PER_CODE = 32


@dataclass
class Vocabularies:
    """The codes of string columns: a table of column_name, category and code, each category once."""

    codes: DataFrame
    counts: dict[str, int]
    sizes: dict[str, int]
    listed: dict[str, list[tuple[int, str]]]

    @classmethod
    def of(cls, codes: DataFrame) -> Vocabularies:
        """Counts and sizes, one row per column, and the codes of short vocabularies."""
        size = F.sum(F.octet_length("category") + BYTES_PER_CODE).alias("size")
        per_column = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), size).collect()
        short = [r["column_name"] for r in per_column if r["n"] <= LISTED_CODES and r["size"] <= LISTED_BYTES]
        listed: dict[str, list[tuple[int, str]]] = {c: [] for c in short}
        for r in codes.where(F.col("column_name").isin(short)).select("column_name", "code", "category").collect():
            listed[r["column_name"]].append((r["code"], r["category"]))
        return cls(codes, {r["column_name"]: r["n"] for r in per_column}, {r["column_name"]: r["size"] for r in per_column}, listed)


def fit_fill_values(df: DataFrame, features: list[str]) -> DataFrame:
    """Fill value of each feature: ``column_name, fill_number, fill_text``.

    Numeric: the mean of non-null, non-NaN values, truncated toward zero for an
    integer column, or -1 when there is none. String: ``UNKNOWN``. One
    aggregate over the rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in features if isinstance(types[c], T.NumericType)]
    aggs = []
    for i, c in enumerate(numeric):
        v = F.col(col_ref(c))
        if is_floating(types[c]):
            v = F.when(~F.isnan(v), v)
        m = F.avg(v)
        if is_integral(types[c]):
            m = m.cast("bigint").cast("double")  # a cast truncates toward zero
        aggs.append(F.coalesce(m.cast("double"), F.lit(-1.0)).alias(f"f{i}"))
    structs = []
    for c in features:
        if c in numeric:
            structs.append(
                F.struct(F.lit(c).alias("column_name"), F.col(f"f{numeric.index(c)}").alias("fill_number"),
                         F.lit(None).cast("string").alias("fill_text"))
            )
        else:
            structs.append(
                F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("fill_number"),
                         F.lit(UNKNOWN).alias("fill_text"))
            )
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*structs)))


def fill_sql(name: str, fill: tuple[float | None, str | None], dt: T.DataType,
             present: dict[str, T.DataType]) -> str:
    """SQL text of one feature with a missing value (null, NaN or absent) filled."""
    from txnscore.operators.trees import sql_double, sql_string

    num, text = fill
    ref = col_ref(name)
    if isinstance(dt, T.StringType):
        value = sql_string(text if text is not None else UNKNOWN)
        return f"COALESCE(CAST({ref} AS STRING), {value})" if name in present else value
    tname = dt.simpleString()
    value = f"CAST({sql_double(num if num is not None else -1.0)} AS {tname})"
    if name not in present:
        return value
    v = f"CASE WHEN NOT isnan({ref}) THEN {ref} END" if is_floating(present[name]) else ref
    return f"COALESCE(CAST({v} AS {tname}), {value})"


def apply_fills(df: DataFrame, fills: dict[str, tuple[float | None, str | None]], types: dict[str, T.DataType]) -> DataFrame:
    """Fill missing features: null, NaN or absent. Other columns pass through.

    ``fills`` maps a feature to ``(fill_number, fill_text)`` and ``types`` to its
    type. An absent feature is created from its fill value. The projection is
    handed to Spark as SQL text in one call.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = [col_ref(c) for c in df.columns if c not in fills]
    exprs += [f"{fill_sql(c, fill, types[c], present)} AS {col_ref(c)}" for c, fill in fills.items()]
    return df.selectExpr(*exprs)


def fit_vocabularies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Category codes of string columns: ``column_name, category, code, n``.

    ``n`` is the value's row count and ``code`` its rank by descending count,
    ties in ascending code-point order, from 0. Nulls are not categories; fill
    them first. Counting is a grouped aggregate with map-side combining, so
    only distinct ``(column, value)`` pairs are shuffled, and ranks are found by
    many tasks side by side, however many values a column has.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, category string, code int, n bigint")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(col_ref(c)).cast("string").alias("category"))
                      for c in columns])
        ).alias("p")
    ).select("p.*").where(F.col("category").isNotNull())
    counts = pairs.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_rows(counts, [F.col("n").desc(), F.col("category").cast("binary")], group="column_name", name="code")
    return ranked.select("column_name", "category", F.col("code").cast("int").alias("code"), "n")


def encode_categories(df: DataFrame, vocabularies: Vocabularies, columns: list[str]) -> DataFrame:
    """Replace each string column with its code as a double, under the same name.

    A value not listed, and a null, gets the number of codes of its column. Short
    vocabularies are looked up in place, most frequent values first. Rows are joined with
    the codes of long ones, where adaptive execution splits hot values.
    """
    from txnscore.operators.trees import sql_string

    exprs = {}
    for i, c in enumerate(c for c in columns if c in df.columns):
        n = vocabularies.counts.get(c, 0)
        if n and c not in vocabularies.listed:
            own = vocabularies.codes.where(F.col("column_name") == c).select(F.col("category").alias(f"__key_{i}"), F.col("code").alias(f"__code_{i}"))
            if vocabularies.sizes[c] <= BROADCAST_BYTES:
                own = F.broadcast(own)
            df = df.join(own, F.col(col_ref(c)).cast("string") == F.col(f"__key_{i}"), "left")
            code = f"CAST(__code_{i} AS DOUBLE)"
        elif n:
            codes, categories = zip(*sorted(vocabularies.listed[c]))
            place = f"array_position(array({', '.join(map(sql_string, categories))}), CAST({col_ref(c)} AS STRING))"
            code = f"get(array({', '.join(f'{k}D' for k in codes)}), CAST({place} AS INT) - 1)"
        else:
            code = "NULL"
        exprs[c] = f"COALESCE({code}, {n}D) AS {col_ref(c)}"
    return df.selectExpr(*[exprs.get(c, col_ref(c)) for c in df.columns if not c.startswith(("__key_", "__code_"))])


def string_index_per_batch(
    df: DataFrame, batch: str, columns: list[str], row_key: list[str]
) -> DataFrame:
    """Encode string columns with vocabularies fitted separately in each batch.

    Within a batch, codes run by descending count, ties in code-point order;
    null and unseen values get the batch's number of distinct values. Rows are
    turned into ``(row, column, value)`` pairs, joined with the per-batch
    codes on ``(batch, column, value)`` and folded back by row key, so the
    work is spread by value and hot values are left to adaptive skew handling.
    """
    if not columns:
        return df
    pairs = df.select(
        *[F.col(col_ref(k)) for k in row_key],
        F.col(col_ref(batch)).alias("__batch"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(col_ref(c)).cast("string").alias("category"))
                      for c in columns])
        ).alias("p"),
    ).select(*row_key, "__batch", "p.column_name", "p.category")
    counts = (
        pairs.where(F.col("category").isNotNull())
        .groupBy("__batch", "column_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = counts.withColumn("__group", F.struct("__batch", "column_name"))
    ranked = rank_rows(counts, [F.col("n").desc(), F.col("category").cast("binary")], group="__group", name="code")
    codes = ranked.select("__batch", "column_name", "category", F.col("code").cast("double").alias("code"))
    sizes = counts.groupBy("__batch", "column_name").agg(F.count(F.lit(1)).cast("double").alias("k"))
    coded = (
        pairs.join(codes, on=["__batch", "column_name", "category"], how="left")
        .join(sizes, on=["__batch", "column_name"], how="left")
        .select(*row_key, "column_name", F.coalesce("code", "k", F.lit(0.0)).alias("code"))
    )
    wide = coded.groupBy(*row_key).pivot("column_name", columns).agg(F.first("code"))
    rest = df.drop(*columns)
    return rest.join(wide, on=row_key, how="inner").select(*[F.col(col_ref(c)) for c in df.columns])


def assemble(df: DataFrame, features: list[str], keep_invalid: bool, out: str = "features") -> DataFrame:
    """Pack features into one vector column.

    ``keep_invalid`` keeps every row with null as NaN; otherwise a row with a
    null or NaN feature is dropped.
    """
    cast = df.select(
        *[F.col(col_ref(c)) for c in df.columns if c not in features],
        *[F.col(col_ref(c)).cast("double").alias(c) for c in features],
    )
    va = VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep" if keep_invalid else "skip")
    return va.transform(cast)


def assemble_skip(df: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Key and features as an array; rows with a null or NaN feature are dropped."""
    return assemble(df, features, keep_invalid=False).select(
        F.col(col_ref(key)), probability_array("features").alias("features")
    )


def assemble_keep(df: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Key and features as an array, keeping every row; null becomes NaN."""
    return assemble(df, features, keep_invalid=True).select(
        F.col(col_ref(key)), probability_array("features").alias("features")
    )


__all__ = [
    "fit_fill_values",
    "apply_fills",
    "fit_vocabularies",
    "Vocabularies",
    "encode_categories",
    "string_index_per_batch",
    "assemble",
    "assemble_skip",
    "assemble_keep",
    "LABEL",
]
