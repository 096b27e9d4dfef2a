"""Area under the precision-recall curve."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.operators.ranking import running_totals
from txnscore.schema import col_ref


def pr_auc(df: DataFrame, score: str | Column, label: str = "label", num_bins: int = 0) -> float | None:
    """Unweighted area under the precision-recall curve; None without positives.

    Thresholds are the distinct scores in descending order. The curve starts
    at recall 0 with the first threshold's precision and the area is the sum
    of trapezoids; it is not average precision. ``num_bins=0`` keeps every
    distinct score; a positive ``num_bins`` groups neighbouring scores into
    about that many thresholds. Spark ML counts rows per score, sorts the
    scores by range partitioning and sums each partition in place, so no
    single task sees all scores.
    """
    s = F.col(col_ref(score)) if isinstance(score, str) else score
    data = df.select(s.cast("double").alias("__score"), F.col(col_ref(label)).cast("double").alias("__label"))
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("__label") == 1.0).alias("pos")).first()
    if not counts["pos"]:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="__score", labelCol="__label", metricName="areaUnderPR", numBins=num_bins
    )
    return float(ev.evaluate(data))


def pr_auc_by_group(df: DataFrame, group: str, score: str, label: str, weight: str) -> DataFrame:
    """``group`` and the ``pr_auc`` of its rows, as ``pr_auc`` defines it; null without positives.

    Each row stands for ``weight`` equal ones. All curves are summed in one pass over the
    distinct scores, whatever the number of groups.
    """
    points = df.groupBy(group, score).agg(F.sum(weight).alias("n"), F.sum(F.when(F.col(label) == 1, F.col(weight)).otherwise(0)).alias("hits"))
    curve = running_totals(points, [F.col(score).desc()], ["n", "hits"], group=group)
    precision = F.col("total_hits") / F.col("total_n")
    before = F.try_divide(F.col("total_hits") - F.col("hits"), F.col("total_n") - F.col("n"))
    area = F.sum(F.col("hits") * (precision + F.coalesce(before, precision)) / 2)
    return curve.groupBy(group).agg(F.try_divide(area, F.sum("hits")).alias("pr_auc"))


def alert_thresholds(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Rows and positives flagged at every whole percentage from 0 to 100, with precision and recall.

    A row is flagged from the threshold that its probability reaches. Rows are counted
    once, by the highest such threshold; the totals are taken over these 101 counts.
    """
    splits = [t / 100 for t in range(101)] + [float("inf")]
    reached = Bucketizer(splits=splits, inputCol="__p", outputCol="step")
    rows = reached.transform(df.select(F.col(col_ref(probability)).alias("__p"), F.col(col_ref(label)).alias("__label")))
    counts = rows.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("__label") == 1).alias("hits"))
    steps = df.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    above = Window.orderBy(F.col("threshold_pct").desc())
    totals = steps.join(counts, F.col("threshold_pct") == F.col("step"), "left").select(
        "threshold_pct",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_flagged"),
        F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("n_caught"),
        F.coalesce(F.sum("hits").over(Window.partitionBy(F.lit(0))), F.lit(0)).alias("positives"),
    )
    return totals.select(
        "threshold_pct", "n_flagged", "n_caught",
        F.try_divide("n_caught", "n_flagged").alias("precision"), F.try_divide("n_caught", "positives").alias("recall"),
    )


def p_fraud(probability: str = "probability") -> Column:
    """Fraud probability: the second slot of the class-probability array."""
    return F.col(probability)[1]


# Exact PR-AUC of TransactionAmt against isFraud, stated as SQL over card_txns.
PR_AUC_SQL = """
WITH pts AS (
  SELECT TransactionAmt AS s, SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, COUNT(*) AS cnt
  FROM card_txns GROUP BY TransactionAmt
), cum AS (
  SELECT s, pos, cnt,
    SUM(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    SUM(cnt) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at,
    SUM(pos) OVER () AS p_all
  FROM pts
), curve AS (
  SELECT tp * 1.0 / p_all AS r, tp * 1.0 / n_at AS pr,
    (tp - pos) * 1.0 / p_all AS r0,
    CASE WHEN n_at - cnt = 0 THEN tp * 1.0 / n_at ELSE (tp - pos) * 1.0 / (n_at - cnt) END AS pr0
  FROM cum WHERE p_all > 0
)
SELECT SUM((r - r0) * (pr + pr0) / 2.0) AS pr_auc FROM curve
"""
