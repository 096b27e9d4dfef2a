"""Ranks and running totals of all rows of a table in one order, found by many tasks side by side.

Rows are dealt out by ranges of the order, so that even one group with most of the
rows is spread over tasks; each task sorts its range. What earlier ranges hold, one
row per task and group, then turns places into ranks and sums into running totals.
The sorted rows are written to the session's shared folder in between, because a
second evaluation may deal them differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

# monotonically_increasing_id holds the task in its upper bits and the row's place in the task below.
ROW_BITS = 33


def _dealt(df: DataFrame, order: list, keys: list[str]) -> DataFrame:
    """The rows in sorted ranges, with their ``_task`` and their ``_place`` in the whole order."""
    by, folder = [*[F.col(k) for k in keys], *order], new_folder(df.sparkSession, "ranked")
    ranges = df.repartitionByRange(*by).sortWithinPartitions(*by)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder).withColumn("_task", F.shiftright("_place", ROW_BITS))


def _with_earlier(dealt: DataFrame, keys: list[str], totals: dict) -> DataFrame:
    """``dealt`` with each of ``totals`` summed over the earlier ranges of the row's group, 0 for the first."""
    ranges = dealt.groupBy("_task", *keys).agg(F.min("_place").alias("_first"), *[t.alias(name) for name, t in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("_task").alias("_range"),
        "_first",
        *[F.col(k).alias("_group") for k in keys],
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in totals],
    )
    same = F.col("_task") == F.col("_range")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col("_group"))
    return dealt.join(ranges, same)


def rank_rows(df: DataFrame, order: list, group: str | None = None, name: str = "rank") -> DataFrame:
    """The rows of ``df`` with their rank, from 0, in ``order``, or within each ``group``.

    Rows that ``order`` doesn't tell apart get ranks in any order. ``df`` has no columns
    that start with an underscore and one of task, place, range, first, group or before.
    """
    keys = [group] if group else []
    found = _with_earlier(_dealt(df, order, keys), keys, {"_before": F.count(F.lit(1))})
    return found.select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias(name))


def running_totals(df: DataFrame, order: list, values: list[str], group: str | None = None) -> DataFrame:
    """The rows of ``df`` with the totals of ``values`` up to and with the row, as ``total_<value>``.

    ``order`` tells the rows of a group apart. Column names as for ``rank_rows``.
    """
    keys = [group] if group else []
    found = _with_earlier(_dealt(df, order, keys), keys, {f"_before_{v}": F.sum(v) for v in values})
    within = Window.partitionBy("_task", *keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return found.select(*df.columns, *[(F.sum(v).over(within) + F.col(f"_before_{v}")).alias(f"total_{v}") for v in values])
