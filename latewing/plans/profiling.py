"""Profiling jobs over cleaned and weather-enriched flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewing.operators import patterns
from latewing.operators import profile as prof
from latewing.operators import weather
from latewing.plans.ingest import cleaned_flights, enriched_flights
from latewing.session import cut_lineage, table_path


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of on-time and late cleaned flights."""
    return prof.class_balance(cleaned_flights(spark, tables_dir))


def delay_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share and flight count per scheduled departure hour."""
    return prof.delay_rate_by_hour(cleaned_flights(spark, tables_dir))


def peak_delay_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departure hour with the highest late share."""
    return prof.peak_delay_hour(cleaned_flights(spark, tables_dir))


def top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate of the twelve busiest carriers."""
    return prof.top_carriers(cleaned_flights(spark, tables_dir))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights numbered by date, then file order."""
    return prof.sort_by_time(cleaned_flights(spark, tables_dir)).select("pos", "source_file", "line_no", "FL_DATE")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread and exact quartiles of the profiled columns."""
    return prof.numeric_summary(enriched_flights(spark, tables_dir))


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the profiled columns, with exact counts."""
    return prof.approx_numeric_quantiles(enriched_flights(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of profiled columns and the label."""
    return prof.correlation_matrix(enriched_flights(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the interquartile fences per outlier-profiled column."""
    return prof.iqr_outliers(enriched_flights(spark, tables_dir))


def unpivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the outlier-profiled columns."""
    return prof.unpivot_features(enriched_flights(spark, tables_dir))


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the outlier-profiled columns."""
    return prof.boxplot_stats(enriched_flights(spark, tables_dir))


def weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights lacking some or all weather, per leg and overall."""
    return weather.weather_coverage(enriched_flights(spark, tables_dir))


def profile_flights(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The profiling job: every profile table written below ``output``; returns an index.

    The enriched flights are checkpointed once, so each report reads them
    without repeating ingest.
    """
    out = output or table_path(spark, "profile", tables_dir)
    clean = cut_lineage(cleaned_flights(spark, tables_dir))
    enriched = cut_lineage(enriched_flights(spark, tables_dir))
    reports = {
        "class_balance": prof.class_balance(clean),
        "delay_rate_by_hour": prof.delay_rate_by_hour(clean),
        "peak_delay_hour": prof.peak_delay_hour(clean),
        "top_carriers": prof.top_carriers(clean),
        "numeric_summary": prof.numeric_summary(enriched),
        "correlation_matrix": prof.correlation_matrix(enriched),
        "iqr_outliers": prof.iqr_outliers(enriched),
        "boxplot_stats": prof.boxplot_stats(enriched),
        "weather_coverage": weather.weather_coverage(enriched),
    }
    index = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "report string, path string, n_rows bigint")


def delay_rate_by_route_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per route and month, beside the route's overall share."""
    return patterns.delay_rate_by_route_month(cleaned_flights(spark, tables_dir))


def carrier_hour_delay_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per carrier and scheduled departure hour."""
    return patterns.carrier_hour_delay_matrix(cleaned_flights(spark, tables_dir))


def weather_delay_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share by rain and wind at the origin, against dry, calm days."""
    return patterns.weather_delay_lift(enriched_flights(spark, tables_dir))


def delay_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share by hour, apart for airports that already ran late that day."""
    return patterns.delay_carryover(cleaned_flights(spark, tables_dir))
