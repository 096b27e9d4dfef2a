"""Spark type names and column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Spark type names that a column catalogue may hold, mapped to their types.
# Any other name is read as a string column.
_TYPE_NAMES = {
    "boolean": T.BooleanType(),
    "tinyint": T.ByteType(),
    "byte": T.ByteType(),
    "smallint": T.ShortType(),
    "short": T.ShortType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def type_name(dt: T.DataType) -> str:
    """Spark's short name of a type: ``bigint``, ``int``, ``double``, ``string``..."""
    return dt.simpleString()


def parse_type(name: str | None) -> T.DataType:
    """Type for a Spark type name; an unknown or missing name means string."""
    if name is None:
        return T.StringType()
    key = name.strip().lower()
    if key in _TYPE_NAMES:
        return _TYPE_NAMES[key]
    if key.startswith("decimal"):
        try:
            return T._parse_datatype_string(key)
        except Exception:
            return T.StringType()
    return T.StringType()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, T.IntegralType)


def col_ref(name: str) -> str:
    """Back-quoted column name, safe for names with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
