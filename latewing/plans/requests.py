"""Trip-request jobs: weather mode and sources, validation, model inputs, rule reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewing.operators import drift, geo
from latewing.operators import itinerary as it
from latewing.plans.ingest import enriched_flights
from latewing.sources import forecasts
from latewing.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "itineraries")


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.airport_dimension(read_table(spark, tables_dir, "airports"), "US")


def decode_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecast responses decoded to one day of four values."""
    return forecasts.decode_forecasts(read_table(spark, tables_dir, "forecast_payloads"))


def weather_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: days ahead and forecast or chosen-conditions weather."""
    return it.weather_mode(_requests(spark, tables_dir))


def scenario_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual-mode requests with weather from their chosen labels."""
    return it.scenario_weather(_requests(spark, tables_dir))


def join_forecast_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic-mode requests with forecast weather per leg."""
    return it.join_forecast_weather(_requests(spark, tables_dir),
                                    read_table(spark, tables_dir, "forecast_payloads"))


def validate_itineraries(spark: SparkSession, tables_dir: str, model_uses_weather: bool = True) -> DataFrame:
    """Every input error of each request."""
    return it.validate_itineraries(_requests(spark, tables_dir), _dimension(spark, tables_dir), model_uses_weather)


def itinerary_features(spark: SparkSession, tables_dir: str, model_uses_weather: bool = True) -> DataFrame:
    """Model input columns for each valid request."""
    _, feats = it.request_features(_requests(spark, tables_dir), _dimension(spark, tables_dir),
                                   read_table(spark, tables_dir, "forecast_payloads"), model_uses_weather)
    return feats.drop("mode", "dep_weather", "dest_weather", "errors")


def rule_factors(spark: SparkSession, tables_dir: str, model_uses_weather: bool = True) -> DataFrame:
    """Up to six plain reasons per valid request."""
    _, feats = it.request_features(_requests(spark, tables_dir), _dimension(spark, tables_dir),
                                   read_table(spark, tables_dir, "forecast_payloads"), model_uses_weather)
    return it.rule_factors(feats)


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far trip requests differ from past flights, per model input."""
    return drift.input_drift(enriched_flights(spark, tables_dir), itinerary_features(spark, tables_dir))
