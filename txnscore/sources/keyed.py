"""A table with one current row per key, kept up by streams without rewriting it.

Every micro-batch adds its own latest row of each key, in a folder named for the
stream and the batch; reading takes the latest of all. So neither the order of
batches nor a batch that runs twice changes the table, and a batch costs only its own
rows. The table grows by superseded rows until ``compact`` copies it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.schema import col_ref


def keep_latest(df: DataFrame, key: str, latest: tuple[str, ...]) -> DataFrame:
    """The row of each key that is greatest in the columns of ``latest``, compared in that order."""
    row = F.struct(*[F.col(col_ref(c)) for c in df.columns])
    newest = F.max_by(row, F.struct(*[F.col(col_ref(c)) for c in latest]))
    return df.groupBy(F.col(col_ref(key)).alias("__key")).agg(newest.alias("__row")).select("__row.*")


def write_latest(table: str, key: str, latest: tuple[str, ...]) -> Callable[[DataFrame, int], None]:
    """A batch writer that merges each micro-batch into the keyed table at ``table``."""

    def write(df: DataFrame, batch_id: int) -> None:
        # Batches count from 0 in every stream; the stream's id survives restarts from its checkpoint.
        stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        keep_latest(df, key, latest).write.mode("overwrite").parquet(f"{table.rstrip('/')}/stream={stream}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, table: str, schema: str, key: str, latest: tuple[str, ...]) -> DataFrame:
    """The current row of every key; none if the table does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)
    return keep_latest(stored, key, latest)


def compact(spark: SparkSession, table: str, target: str, schema: str, key: str, latest: tuple[str, ...]) -> None:
    """Copy the current rows to a new keyed table at ``target``, to which the stream may then be moved."""
    latest_rows(spark, table, schema, key, latest).write.parquet(f"{target.rstrip('/')}/stream=compacted/batch_id=0")
