"""Compare the columns of two tables, for example training history and live data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.operators.ranking import running_totals
from txnscore.schema import col_ref, is_floating


def _value_counts(df: DataFrame, columns: dict[str, bool], side: str) -> DataFrame:
    """column_name, number or text, and how many rows hold it; missing values have neither.

    ``columns`` tells of each column whether it is text. Every row gives one pair a column,
    which tasks add up before they send anything.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c, text in columns.items():
        ref = F.col(col_ref(c)) if c in types else F.lit(None)
        if c in types and is_floating(types[c]):
            ref = F.when(~F.isnan(ref), ref)
        number, string = (F.lit(None), ref) if text else (ref, F.lit(None))
        pairs.append(F.struct(F.lit(c).alias("column_name"), number.cast("double").alias("number"), string.cast("string").alias("text")))
    each = df.select(F.inline(F.array(*pairs)))
    return each.groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias(side))


def compare_columns(history: DataFrame, live: DataFrame, columns: dict[str, bool], known: DataFrame) -> DataFrame:
    """One row per column: missing_history, missing_live, distance and unseen_live.

    Missing is null, NaN or an absent column. Among the other values, ``distance`` is for
    numbers the largest difference between the shares of values up to any number, and for
    text half the sum of the differences between the shares of each text; null if a side
    has no values. ``unseen_live`` is the share of live texts that ``known``
    (column_name, category) does not list. An empty table has no shares of missing values.
    """
    counts = _value_counts(history, columns, "history").unionByName(_value_counts(live, columns, "live"), allowMissingColumns=True)
    counts = counts.groupBy("column_name", "number", "text").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("history", "live")])
    listed = known.select("column_name", F.col("category").alias("text"), F.lit(True).alias("listed")).distinct()
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    # Missing values sort first, so that they can be taken off the running totals.
    order = [F.col("number").asc_nulls_first(), F.col("text").asc_nulls_first()]
    totals = running_totals(counts, order, ["history", "live"], group="column_name")

    def of(side: str, condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(side))), F.lit(0)).alias(f"{side}_values")

    per_column = counts.groupBy("column_name").agg(
        of("history", present), of("live", present), F.sum("history").alias("history_rows"), F.sum("live").alias("live_rows")
    )

    def share(side: str, count: str) -> Column:
        return F.try_divide(F.col(count), F.col(f"{side}_values"))

    def up_to(side: str) -> Column:
        missing = F.col(f"{side}_rows") - F.col(f"{side}_values")
        return F.try_divide(F.col(f"total_{side}") - missing, F.col(f"{side}_values"))

    is_text = F.col("text").isNotNull()
    values = totals.where(present).join(listed, ["column_name", "text"], "left").join(F.broadcast(per_column), "column_name")  # one row per column
    distances = values.groupBy("column_name").agg(
        F.max(F.when(~is_text, F.abs(up_to("history") - up_to("live")))).alias("numbers"),
        (F.sum(F.when(is_text, F.abs(share("history", "history") - share("live", "live")))) / 2).alias("texts"),
        F.sum(F.when(is_text & F.col("listed").isNull(), F.col("live")).when(is_text, 0)).alias("unseen"),
    )
    names = history.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").join(distances, "column_name", "left").select(
        "column_name",
        (1 - F.try_divide("history_values", "history_rows")).alias("missing_history"),
        (1 - F.try_divide("live_values", "live_rows")).alias("missing_live"),
        F.coalesce("numbers", "texts").alias("distance"),
        F.try_divide("unseen", "live_values").alias("unseen_live"),
    )
