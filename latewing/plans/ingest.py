"""Ingest jobs: raw rows -> cleaned flights -> processed flights -> weather-enriched flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewing.operators import clean as clean_ops
from latewing.operators import geo, weather
from latewing.session import store_rows, table_path
from latewing.sources.flights import scan_flight_tables
from latewing.sources.sinks import read_csv_table, write_table
from latewing.sources.tables import read_table

# The columns of the stored flights that profiles read, with their types.
PROFILED_COLUMNS = {"dep_hour": "double", "month": "int", "day_of_week": "int", "DISTANCE": "double",
                    "OP_CARRIER": "string", "is_delayed": "int", "w_tmax": "double", "w_prcp": "double"}


def raw_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw flight sources, headers normalised, unioned by name, all text."""
    return scan_flight_tables(spark, tables_dir)


def cleaned_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated flights with parsed values, the late label and time features."""
    return clean_ops.clean_flights(raw_flight_rows(spark, tables_dir))


def cleaning_reject_rows(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the first failing rule, written as a quarantine table."""
    out = output or table_path(spark, "cleaning_rejects", tables_dir)
    clean_ops.cleaning_rejects(raw_flight_rows(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def departure_time_parses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scheduled-departure text with its parsed hour and row count."""
    return clean_ops.dep_time_parse_table(raw_flight_rows(spark, tables_dir))


def coordinate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US airports by exact, untrimmed code: the coordinates the processed table uses."""
    return geo.airport_dimension(read_table(spark, tables_dir, "airports"), "US", normalize=False)


def processed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights with origin and destination coordinates (lazy, not written)."""
    return geo.join_airport_coords(cleaned_flights(spark, tables_dir), coordinate_dimension(spark, tables_dir))


def build_processed_flights(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The ingest job: read, clean, add coordinates, and overwrite the processed table.

    Overwriting makes a rerun after a stop produce the same table.
    """
    out = output or table_path(spark, "processed_flights", tables_dir)
    processed_flights(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def airport_weather(spark: SparkSession, tables_dir: str, processed: DataFrame | None = None) -> DataFrame:
    """Both legs' airport-day station weather (lazy over the given processed rows)."""
    processed = processed if processed is not None else materialized_processed_flights(spark, tables_dir)
    return weather.build_airport_weather(processed, read_table(spark, tables_dir, "stations"),
                                         read_table(spark, tables_dir, "station_days"))


def build_airport_weather(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the origin and destination weather tables (overwriting) and return both legs."""
    out = output or table_path(spark, "airport_weather", tables_dir)
    w = airport_weather(spark, tables_dir)
    w.filter(w["leg"] == "origin").write.mode("overwrite").parquet(f"{out}/origin")
    w.filter(w["leg"] == "dest").write.mode("overwrite").parquet(f"{out}/dest")
    return spark.read.parquet(f"{out}/origin").unionByName(spark.read.parquet(f"{out}/dest"))


def materialized_processed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed flights written once as Parquet, so that each later step loads just the columns it needs."""
    return store_rows(processed_flights(spark, tables_dir), "processed_flights")


def enriched_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed flights with origin and destination daily weather, which is computed once.

    The weather is stored as Parquet, whose size Spark knows: flights are shuffled for the join only if it is large.
    """
    processed = materialized_processed_flights(spark, tables_dir)
    found = store_rows(airport_weather(spark, tables_dir, processed), "airport_weather")
    return weather.enrich_flights_weather(processed, found)


def build_enriched_flights(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the processed table with weather, overwriting, and return it."""
    out = output or table_path(spark, "processed_flights_weather", tables_dir)
    enriched_flights(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scan_processed_flights(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store flights and their weather tables as gzip CSV, overwriting, and read the profiled columns back."""
    out = output or table_path(spark, "exchange", tables_dir)
    processed = materialized_processed_flights(spark, tables_dir)
    found = store_rows(airport_weather(spark, tables_dir, processed), "airport_weather")
    for leg in weather.LEGS:
        write_table(found.filter(found["leg"] == leg), f"{out}/weather_{leg}", "csv")
    write_table(weather.enrich_flights_weather(processed, found), f"{out}/flights", "csv")
    return read_csv_table(spark, f"{out}/flights", PROFILED_COLUMNS)
