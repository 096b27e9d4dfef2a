"""Fraud frequencies observed at each probability that a model gives."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.ranking import rank_rows
from txnscore.schema import col_ref
from txnscore.scratch import new_folder

STEPS_SCHEMA = "step int, p_from double, p_to double, n_rows bigint, n_fraud bigint, frequency double"


def calibration_steps(df: DataFrame, probability: str, label: str, digits: int = 9) -> DataFrame:
    """The rising step function of the probability that lies closest to the labels, one row per step.

    It has the least sum of squared differences from the labels (1, or 0 for anything
    else), so the frequency of a step is its share of positives. Rows are first counted by
    probability, rounded to ``digits``; Spark ML pools the counts range by range, and only
    the steps of the ranges meet on the driver. A rising curve through n labels has in the
    order of n^(2/3) steps at most. Null and NaN probabilities are left out.
    """
    spark, folder = df.sparkSession, new_folder(df.sparkSession, "probabilities")
    p = F.round(F.col(col_ref(probability)).cast("double"), digits)
    rows = df.select(p.alias("p"), F.col(col_ref(label)).alias("label")).where("p is not null and not isnan(p)")
    rows.groupBy("p").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_fraud")).write.parquet(folder)
    points = spark.read.parquet(folder).select("*", (F.col("n_fraud") / F.col("n_rows")).alias("share"), F.col("n_rows").cast("double").alias("weight"))
    if points.isEmpty():
        return spark.createDataFrame([], STEPS_SCHEMA)
    model = IsotonicRegression(featuresCol="p", labelCol="share", weightCol="weight", predictionCol="fitted").fit(points)
    merged = [F.min("p_from").alias("p_from"), F.max("p_to").alias("p_to"), F.sum("n_rows").alias("n_rows"), F.sum("n_fraud").alias("n_fraud")]
    steps = model.transform(points.withColumns({"p_from": F.col("p"), "p_to": F.col("p")})).groupBy("fitted").agg(*merged)
    # Fitted values are sums of rounded shares: equal frequencies can differ in their last digits.
    steps = steps.groupBy((F.col("n_fraud") / F.col("n_rows")).alias("frequency")).agg(*merged)
    ranked = rank_rows(steps, [F.col("p_from")], name="before")
    return ranked.select((F.col("before") + 1).cast("int").alias("step"), "p_from", "p_to", "n_rows", "n_fraud", "frequency")
