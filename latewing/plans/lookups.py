"""Airport, route, station and weather-key lookups over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewing.operators import clean as clean_ops
from latewing.operators import geo, weather
from latewing.plans.ingest import processed_flights, raw_flight_rows
from latewing.sources.tables import read_table


def scan_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport row with code, country and numeric coordinates."""
    return geo.scan_airports(read_table(spark, tables_dir, "airports"))


def airport_dimension(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """One coordinate pair per normalised airport code in one country."""
    return geo.airport_dimension(read_table(spark, tables_dir, "airports"), country)


def route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle miles for every distinct raw (ORIGIN, DEST) pair."""
    return geo.route_distance(raw_flight_rows(spark, tables_dir),
                              geo.airport_dimension(read_table(spark, tables_dir, "airports")))


def reported_vs_great_circle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against great-circle distance per normalised route."""
    clean = clean_ops.clean_flights(raw_flight_rows(spark, tables_dir))
    return geo.reported_vs_great_circle(clean, geo.airport_dimension(read_table(spark, tables_dir, "airports")))


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest weather station for every US airport code."""
    return geo.nearest_station_per_airport(read_table(spark, tables_dir, "airports"),
                                           read_table(spark, tables_dir, "stations"))


def airport_day_keys(spark: SparkSession, tables_dir: str, cap: int | None = None, seed: int = 42) -> DataFrame:
    """Distinct airport-day pairs per leg with flight counts."""
    return weather.airport_day_keys(processed_flights(spark, tables_dir), cap, seed)


def approx_airport_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate airport-day pairs per leg, to size the weather lookup."""
    return weather.approx_airport_day_count(processed_flights(spark, tables_dir))
