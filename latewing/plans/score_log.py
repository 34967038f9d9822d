"""Evaluation of the scores deployed models have logged (the ``prediction_log`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators import calibration
from latewing.operators import evaluate as ev
from latewing.plans.requests import itinerary_features
from latewing.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model at the default cut-off."""
    return ev.binary_metrics(_log(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report with averages, per model."""
    return ev.classification_report(_log(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """51 cut-offs per model and the best one."""
    return ev.threshold_sweep(_log(spark, tables_dir))


def tuned_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics at each model's own logged cut-off."""
    return ev.tuned_metrics(_log(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models side by side, ranked by F1."""
    return ev.compare_models(_log(spark, tables_dir))


def risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band of each logged score relative to its model's cut-off."""
    log = _log(spark, tables_dir)
    return log.select("log_id", ev.risk_band(F.col("p"), F.col("model_threshold")).alias("band"))


def expected_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rough expected minutes of delay of each logged score."""
    return _log(spark, tables_dir).select("log_id", ev.expected_delay_minutes(F.col("p")).alias("minutes"))


def recommendation_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice level of each logged score from fixed cut-offs."""
    return _log(spark, tables_dir).select("log_id", ev.recommendation_level(F.col("p")).alias("advice"))


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model's scores rank late flights above on-time ones."""
    return calibration.ranking_quality(_log(spark, tables_dir))


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late share behind each model's logged scores."""
    return calibration.calibrate_probabilities(_log(spark, tables_dir))


def error_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed delays and false alarms by carrier, departure hour and rain."""
    return calibration.error_analysis(_log(spark, tables_dir), itinerary_features(spark, tables_dir))
