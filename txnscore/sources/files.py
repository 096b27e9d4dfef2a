"""CSV files: scan with a header and write distributed CSV folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.schema import col_ref

# Options that make a CSV folder read back to exactly the rows written:
# quoted text may hold commas, quotes and line breaks; an empty unquoted field
# is a null while a quoted empty string (Spark's default on both sides) stays
# an empty string; leading and
# trailing spaces are kept; doubles use Spark's shortest round-trip text.
_ROUND_TRIP = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


# Marker the reader gives a quoted empty field, so that it is told apart from an
# unquoted empty field (a null) and then turned back into an empty string.
_EMPTY_MARK = "\ue000empty\ue001"


_WHOLE = r"^[+-]?\d+$"
_NUMBER = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)$"


def inferred_schema(texts: DataFrame) -> T.StructType:
    """The narrowest of int, bigint, double and string that holds every value of each text column.

    Nulls and empty texts do not count; a column without values is a string. One aggregate over the rows.
    """

    def width(name: str) -> Column:
        c = F.col(col_ref(name))
        whole = c.rlike(_WHOLE)
        return (
            F.when(F.length(c) > 0, F.when(whole & c.try_cast("int").isNotNull(), 0)
                   .when(whole & c.try_cast("bigint").isNotNull(), 1).when(c.rlike(_NUMBER), 2).otherwise(3))
        )

    types = [T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()]
    widest = texts.agg(*[F.coalesce(F.max(width(c)), F.lit(3)) for c in texts.columns]).first()
    return T.StructType([T.StructField(c, types[w]) for c, w in zip(texts.columns, widest)])


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True
) -> DataFrame:
    """Read CSV with a header.

    With a schema the file is read once; otherwise types are inferred by
    ``inferred_schema``, which costs a second pass over the input. Without
    ``infer`` every column is text.
    """
    if schema is None and infer:
        schema = inferred_schema(csv_scan(spark, path, infer=False))
    reader = spark.read.options(**_ROUND_TRIP).option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.csv(path)
    cols = []
    for f in df.schema.fields:
        c = F.col(col_ref(f.name))
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def csv_export(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write a folder of UTF-8 CSV files with a header, one file per partition.

    Each task writes its own part, so nothing passes through the driver. An
    existing path is replaced when ``overwrite`` is set and is an error
    otherwise.
    """
    writer = df.write.options(**_ROUND_TRIP).option("quoteAll", "false")
    writer.mode("overwrite" if overwrite else "errorifexists").csv(path)
    return path
