"""Queries against reference SQL run by DuckDB on the same stored tables."""

import os

import pytest

from latewing.operators import  patterns, profile, weather
from latewing.plans import ingest, lookups, profiling
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows

ENRICHED_CASES = [
    ("build_processed_flights", ingest.build_processed_flights, weather.BUILD_PROCESSED_FLIGHTS_SQL),
    ("build_airport_weather", ingest.build_airport_weather, weather.BUILD_AIRPORT_WEATHER_SQL),
    ("enrich_flights_weather", ingest.build_enriched_flights, weather.ENRICH_FLIGHTS_WEATHER_SQL),
    ("airport_day_keys", lookups.airport_day_keys, weather.AIRPORT_DAY_KEYS_SQL),
    ("weather_coverage", profiling.weather_coverage, weather.WEATHER_COVERAGE_SQL),
    ("weather_delay_lift", profiling.weather_delay_lift, patterns.WEATHER_DELAY_LIFT_SQL),
    ("numeric_summary", profiling.numeric_summary, profile.NUMERIC_SUMMARY_SQL),
    ("correlation_matrix", profiling.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    ("iqr_outliers", profiling.iqr_outliers, profile.IQR_OUTLIERS_SQL),
    ("boxplot_stats", profiling.boxplot_stats, profile.BOXPLOT_STATS_SQL),
    ("unpivot_features", profiling.unpivot_features, profile.UNPIVOT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,query,sql", ENRICHED_CASES, ids=[c[0] for c in ENRICHED_CASES])
def test_enriched_query_matches_sql(spark, name, query, sql):
    tables = os.path.join(data_root(), "odd")
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_approx_airport_day_count_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    approx = {r.leg: r for r in lookups.approx_airport_day_count(spark, tables).collect()}
    exact = {r.leg: r["count"] for r in lookups.airport_day_keys(spark, tables).groupBy("leg").count().collect()}
    n_rows = ingest.cleaned_flights(spark, tables).count()
    for leg, n in exact.items():
        assert abs(approx[leg].approx_pairs - n) <= 0.05 * n
        assert approx[leg].n_rows == n_rows


def test_approx_quantiles_rank_bound(spark):
    tables = os.path.join(data_root(), "odd")
    enriched = ingest.enriched_flights(spark, tables)
    got = profiling.approx_numeric_quantiles(spark, tables).collect()
    for r in got:
        vals = sorted(v[0] for v in enriched.select(r.column_name).dropna().collect())
        assert r.n == len(vals)
        if not vals:
            assert r.value is None
            continue
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        target = r.p * len(vals)
        assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)
