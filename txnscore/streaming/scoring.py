"""Stream scoring: messages in, predictions out.

Per micro-batch: parse the payload once against the pipeline's message
schema, set aside messages that cannot be scored (with the reason), fill,
encode and score the rest with the saved pipeline, and write the rows in the
prediction table's layout, sorted by key inside each file. Scoring is
stateless, so a batch's rows never depend on other batches or on batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.messages import json_decode, message_schema, whole_numbers
from txnscore.operators.pipeline import ScoringPipeline
from txnscore.schema import col_ref, parse_type
from txnscore.sources.catalog import conform_to_table
from txnscore.streaming.microbatch import batch_folder, run_microbatch

META = ("topic", "partition", "offset")
REASON = "reason"


def decode_messages(messages: DataFrame, pipeline: ScoringPipeline, keep: tuple[str, ...] = META) -> DataFrame:
    """Every message parsed into typed fields, after ``keep`` columns and the ``reason`` it can't be scored.

    Int fields written as whole floats keep their value.
    """
    fields = pipeline.message_fields()
    schema = message_schema(fields, lenient_integers=True)
    decoded = json_decode(messages, schema, keep=keep, reason=REASON, key=pipeline.key)
    return whole_numbers(decoded, {n: parse_type(t) for n, t in fields})


def good_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNull()).drop(REASON)


def score_decoded(decoded: DataFrame, pipeline: ScoringPipeline, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions of the good messages in the prediction table's layout, after ``keep`` columns."""
    scored = pipeline.transform(good_messages(decoded), keep=tuple(keep))
    sink = conform_to_table(scored, pipeline.sink_schema())
    if not keep:
        return sink
    return scored.selectExpr(*map(col_ref, keep), *map(col_ref, sink.columns))


def score_messages(messages: DataFrame, pipeline: ScoringPipeline, keep: tuple[str, ...] = ()) -> DataFrame:
    """``score_decoded`` of messages that are not parsed yet."""
    return score_decoded(decode_messages(messages, pipeline, keep=tuple(dict.fromkeys((*META, *keep)))), pipeline, keep)


def start_scoring(
    stream: DataFrame,
    pipeline: ScoringPipeline,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    trigger: str = "available_now",
    preview_rows: int = 20,
    preview_sink=None,
    keep: tuple[str, ...] = (),
):
    """Start the scoring stream.

    Each batch overwrites ``output/batch_id=<n>`` (and ``quarantine/...`` for
    bad messages), which makes replays idempotent. ``preview_sink(rows,
    batch_id)`` receives the first ``preview_rows`` scored rows of a batch in
    key order; by default they are printed.
    """
    pipeline.node_rows()
    pipeline.vocabularies()

    def transform(batch: DataFrame) -> DataFrame:
        return batch

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, pipeline, keep=tuple(dict.fromkeys((*META, *keep)))).persist()
        try:
            scored = score_decoded(decoded, pipeline, keep=keep).sortWithinPartitions(pipeline.key)
            scored.write.mode("overwrite").parquet(batch_folder(output, batch_id))
            if quarantine:
                bad = decoded.where(F.col(REASON).isNotNull()).select(*META, REASON)
                bad.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
            if preview_rows:
                top = spark_preview(spark_of(batch), batch_folder(output, batch_id), pipeline.key, preview_rows)
                if preview_sink is None:
                    top.show(preview_rows, truncate=40)
                else:
                    preview_sink(top, batch_id)
        finally:
            decoded.unpersist()

    return run_microbatch(stream, transform, write, checkpoint, trigger)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def spark_preview(spark: SparkSession, folder: str, key: str, n: int) -> DataFrame:
    """First ``n`` written rows of a batch in key order, with the fraud probability."""
    rows = spark.read.parquet(folder)
    return rows.select(key, "prediction", F.col("probability")[1].alias("p_fraud")).orderBy(key).limit(n)
