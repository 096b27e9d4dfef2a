"""Run a batch transform and a write on each micro-batch of a stream.

Each non-empty micro-batch is written to its own ``batch_id=<n>`` folder and
replaces that folder when the batch is replayed after a failure, so the
output holds every batch exactly once. Progress is kept in the checkpoint
location, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


def write_batch_folder(output: str, file_format: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A batch writer that overwrites the batch's own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(file_format).save(batch_folder(output, batch_id))

    return write


def spread(batch: DataFrame) -> DataFrame:
    """The batch in at least as many parts as tasks can run: one message file is often a single part."""
    parts = batch.sparkSession.sparkContext.defaultParallelism
    return batch if batch.rdd.getNumPartitions() >= parts else batch.repartition(parts)


def apply_trigger(writer, trigger: str):
    """``available_now`` runs until the data present at start is done; ``once`` runs one
    batch; ``processing:<interval>`` (for example ``processing:10 seconds``) keeps running."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger.startswith("processing:"):
        return writer.trigger(processingTime=trigger.split(":", 1)[1].strip())
    raise ValueError(f"unknown trigger {trigger!r}")


def run_microbatch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = "available_now",
    query_name: str | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a stateless micro-batch query; empty batches are skipped.

    ``on_batch`` sees each transformed, non-empty batch after it is written,
    for example to show a preview.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        out = transform(spread(batch))
        write(out, batch_id)
        if on_batch is not None:
            on_batch(out, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query with a finite trigger and raise its error, if any."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
