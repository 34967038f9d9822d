"""How well logged scores rank and size the risk, and where deployed models go wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.operators.evaluate import confusion_aggs, metric_columns, scored_rows
from latewing.operators.patterns import rain_band
from latewing.session import cut_lineage

RANK_BUCKETS = 4096


def _outcomes_by_score(scores: DataFrame) -> DataFrame:
    """Late and on-time rows per model and distinct score."""
    late = F.col("is_delayed") == 1
    return scored_rows(scores).groupBy("model_id", "p").agg(F.count_if(late).alias("late"), F.count_if(~late).alias("on_time"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve, average precision and Brier score per model, over all pairs of rows.

    The rows above each score are counted in two steps, whole buckets of
    scores and then scores within a bucket, so no task orders a whole model.
    """
    per = _outcomes_by_score(scores).withColumn("bucket", F.floor(F.col("p") * RANK_BUCKETS))
    higher = Window.partitionBy("model_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("model_id", "bucket").orderBy(F.desc("p")).rowsBetween(Window.unboundedPreceding, -1)
    counts = ("late", "on_time")
    buckets = per.groupBy("model_id", "bucket").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "model_id", "bucket", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_higher") for c in counts])
    ranked = per.join(buckets, ["model_id", "bucket"]).select(
        "model_id", "p", *counts,
        *[(F.col(f"{c}_higher") + F.coalesce(F.sum(c).over(within), F.lit(0))).cast("double").alias(f"{c}_above") for c in counts])
    caught = F.col("late_above") + F.col("late")
    sums = ranked.groupBy("model_id").agg(
        F.sum(F.col("late") + F.col("on_time")).alias("n"), F.sum("late").alias("n_late"),
        F.sum(F.col("on_time") * (F.col("late_above") + F.col("late") / 2)).alias("pairs"),
        F.sum(F.col("late") * caught / (caught + F.col("on_time_above") + F.col("on_time"))).alias("precisions"),
        F.sum(F.col("late") * F.pow(F.col("p") - 1, F.lit(2)) + F.col("on_time") * F.pow("p", F.lit(2))).alias("squares"))
    n_pairs = F.col("n_late").cast("double") * (F.col("n") - F.col("n_late"))
    return sums.select("model_id", "n", "n_late", F.try_divide("pairs", n_pairs).alias("auc"),
                       F.try_divide("precisions", "n_late").alias("average_precision"),
                       (F.col("squares") / F.col("n")).alias("brier"))


def calibrate_probabilities(scores: DataFrame) -> DataFrame:
    """Each model's distinct scores with the late share that its log supports, never falling as scores rise.

    The fit pools scores, so what leaves the cluster is one entry per level of risk, not per row.
    """
    n = F.col("late") + F.col("on_time")
    per = cut_lineage(VectorAssembler(inputCols=["p"], outputCol="score").transform(
        _outcomes_by_score(scores).select("model_id", "p", n.alias("n"), (F.col("late") / n).alias("delay_rate"))))
    fit = IsotonicRegression(featuresCol="score", labelCol="delay_rate", weightCol="n", predictionCol="calibrated_p")
    fitted = []
    for row in per.select("model_id").distinct().orderBy("model_id").collect():
        rows = per.filter(F.col("model_id") == row["model_id"])
        fitted.append(fit.fit(rows).transform(rows))
    out = reduce(DataFrame.unionAll, fitted) if fitted else per.withColumn("calibrated_p", F.lit(None).cast("double"))
    return out.select("model_id", "p", "n", "delay_rate", "calibrated_p")


def error_analysis(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Missed delays and false alarms per model by carrier, departure hour and rain at the origin.

    ``features`` has one row per request. Scores of other requests count under a NULL value.
    """
    inputs = features.select("request_id", F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
            ("carrier", F.col("OP_CARRIER")), ("hour", F.floor("dep_hour").cast("string")),
            ("weather", rain_band(F.col("w_prcp"))))]).alias("known"))
    unknown = F.array(*[F.struct(F.lit(name).alias("dimension"), F.lit(None).cast("string").alias("value"))
                        for name in ("carrier", "hour", "weather")])
    rows = scored_rows(scores).select("request_id", "model_id", "model_threshold", "p", "is_delayed").join(
        inputs, "request_id", "left").select("*", F.inline(F.coalesce("known", unknown)))
    counted = rows.groupBy("model_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_delayed").alias("delay_rate"), F.avg("p").alias("mean_p"),
        *confusion_aggs(F.col("p") >= F.col("model_threshold")))
    m = metric_columns(*[F.col(c) for c in ("tp", "fp", "fn", "tn")])
    return counted.select("model_id", "dimension", "value", "n", F.col("fn").alias("missed"), F.col("fp").alias("false_alarms"),
                          *[m[c].alias(c) for c in ("precision", "recall", "f1")], "delay_rate", "mean_p")


# Reference SQL (DuckDB dialect) over the ``prediction_log`` table.
RANKING_QUALITY_SQL = """WITH s AS (SELECT * FROM prediction_log WHERE p IS NOT NULL AND is_delayed IS NOT NULL),
c AS (SELECT model_id, p, sum(is_delayed) AS late, count(*) AS n FROM s GROUP BY ALL),
r AS (SELECT *, sum(late) OVER w AS late_from, sum(n) OVER w AS n_from FROM c
  WINDOW w AS (PARTITION BY model_id ORDER BY p DESC))
SELECT model_id, CAST(sum(n) AS BIGINT) AS n, CAST(sum(late) AS BIGINT) AS n_late,
  sum((n - late) * (late_from - late / 2)) / nullif(sum(late) * sum(n - late), 0) AS auc,
  sum(late * late_from / n_from) / nullif(sum(late), 0) AS average_precision,
  (SELECT avg(power(p - is_delayed, 2)) FROM s WHERE s.model_id = r.model_id) AS brier
FROM r GROUP BY model_id"""
