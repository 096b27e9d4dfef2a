"""Vector columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def probability_array(col: str | Column = "probability") -> Column:
    """The class-probability vector as ``array<double>``, slots in order."""
    c = F.col(col) if isinstance(col, str) else col
    return vector_to_array(c, dtype="float64")
