"""JSON messages: encode rows, key them, and decode payloads.

A message is a ``key`` string and a ``value`` holding one UTF-8 JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.hashing import bucket
from txnscore.schema import col_ref, is_floating

MESSAGE_KEYS = 11  # message keys run from "0" to "10"

# Text that Spark's JSON reader gives a string field when the producer wrote a
# bare NaN token instead of leaving the field out.
BARE_NAN_TEXT = '"NaN"'

NULL_VALUE, INVALID_JSON, MISSING_KEY = "null_value", "invalid_json", "missing_key"


def json_value(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One UTF-8 JSON object per row, as binary.

    Null and NaN fields are left out; strings keep non-ASCII text unescaped.
    """
    cols = columns if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for c in cols:
        ref = F.col(col_ref(c))
        if is_floating(types[c]):
            ref = F.when(~F.isnan(ref), ref)
        fields.append(ref.alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).cast("binary")


def json_encode(df: DataFrame, key: str = "TransactionID") -> DataFrame:
    """``key`` column and the row as a JSON ``value``."""
    return df.select(F.col(col_ref(key)).alias(key), json_value(df).alias("value"))


def message_key(key: str | Column = "TransactionID", n: int = MESSAGE_KEYS) -> Column:
    """Message key ``"0"``..``"n-1"`` that depends only on the id, so retries agree."""
    return bucket(key, n).cast("string")


def message_schema(spec_rows: list[tuple[str, str]], lenient_integers: bool = False) -> T.StructType:
    """Schema of the message payload from ``(name, spark type name)`` pairs.

    With ``lenient_integers`` an int field is read as double, so that ``3.0``
    written for an int keeps its value; ``whole_numbers`` casts it back.
    """
    from txnscore.schema import parse_type

    fields = []
    for name, tname in spec_rows:
        dt = parse_type(tname)
        if lenient_integers and isinstance(dt, T.IntegerType):
            dt = T.DoubleType()
        fields.append(T.StructField(name, dt, True))
    return T.StructType(fields)


def payload(value: Column, schema: T.StructType) -> Column:
    """The fields of a payload that is exactly one valid UTF-8 JSON object, else null."""
    text, strict = value.cast("string"), {"allowSingleQuotes": "false"}
    # Spark ignores text after a closed value. None can close both a list and an outer object.
    within = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), T.StructType([T.StructField("v", schema)]), strict)["v"]
    any_field = T.ArrayType(T.StructType([T.StructField(schema.fields[0].name, T.StringType())]))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), any_field, strict)
    return F.when(F.is_valid_utf8(text) & (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), within)


def reason_column(value: Column, parsed: Column, key: str) -> Column:
    """First reason a message cannot be scored, or null for a good message; ``parsed`` is its ``payload``.

    * ``null_value``: no payload.
    * ``invalid_json``: not valid UTF-8, or not one JSON object.
    * ``missing_key``: no field named exactly ``key``, or it is null, NaN,
      not an integer, or written with a decimal point.
    """
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(parsed.isNull(), F.lit(INVALID_JSON))
        .when(parsed[key].isNull(), F.lit(MISSING_KEY))
    )


def json_decode(
    messages: DataFrame,
    schema: T.StructType,
    keep: tuple[str, ...] = (),
    value: str = "value",
    reason: str | None = None,
    key: str = "TransactionID",
) -> DataFrame:
    """Parse each payload once against a fixed schema and flatten it.

    Unknown fields are ignored, names are case-sensitive, a missing or mistyped
    field becomes null, and so does a bare NaN token in a string field, with which
    producers write a missing value. A payload that is not exactly one JSON object
    gives an all-null row. ``keep`` columns of the message come first, then, if
    named, the ``reason`` why the message cannot be scored.
    """
    kept = [F.col(col_ref(k)) for k in keep]
    parsed = messages.select(*kept, F.col(value).alias("__value"), payload(F.col(value), schema).alias("__payload"))
    if reason:
        kept.append(reason_column(F.col("__value"), F.col("__payload"), key).alias(reason))
    fields = []
    for f in schema.fields:
        ref = f"__payload.{col_ref(f.name)}"
        if isinstance(f.dataType, T.StringType):
            ref = f"IF({ref} != '{BARE_NAN_TEXT}', {ref}, NULL)"
        fields.append(F.expr(f"{ref} AS {col_ref(f.name)}"))
    return parsed.select(*kept, *fields)


def whole_numbers(decoded: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Bring int fields that were read as double back to int; fractions become null."""
    cols = []
    for f in decoded.schema.fields:
        ref = col_ref(f.name)
        if isinstance(types.get(f.name), T.IntegerType) and isinstance(f.dataType, T.DoubleType):
            ref = f"IF({ref} = FLOOR({ref}) AND ABS({ref}) < {2.0**31}D, CAST({ref} AS INT), NULL) AS {ref}"
        cols.append(ref)
    return decoded.selectExpr(*cols)
