"""Where and when flights run late: by route and season, carrier and hour, weather, and earlier delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.parsing import normalize_code
from latewing.operators.clean import CLEAN_FLIGHTS_CTE_SQL
from latewing.operators.itinerary import SCENARIO_WEATHER, WEATHER_MEASURES
from latewing.operators.weather import ENRICHED_CTE_SQL
from latewing.session import cut_lineage


def _n_flights() -> Column:
    return F.count(F.lit(1)).alias("n_flights")


def _delay_rate() -> Column:
    return F.avg("is_delayed").alias("delay_rate")


def _dep_h() -> Column:
    return F.floor("dep_hour").cast("int").alias("dep_h")


def delay_rate_by_route_month(flights: DataFrame) -> DataFrame:
    """Late share per directed route and month, beside the route's share over all months."""
    months = flights.groupBy(normalize_code("ORIGIN").alias("origin"), normalize_code("DEST").alias("dest"), "month").agg(
        _n_flights(), F.sum("is_delayed").alias("late"))
    route = Window.partitionBy("origin", "dest")
    return months.select("origin", "dest", "month", "n_flights", (F.col("late") / F.col("n_flights")).alias("delay_rate"),
                         (F.sum("late").over(route) / F.sum("n_flights").over(route)).alias("route_delay_rate"))


def carrier_hour_delay_matrix(flights: DataFrame) -> DataFrame:
    """Late share per carrier and scheduled departure hour."""
    return flights.groupBy(F.col("OP_CARRIER").alias("carrier"), _dep_h()).agg(_n_flights(), _delay_rate())


def _condition(label: str, measure: str) -> float:
    return SCENARIO_WEATHER[label][WEATHER_MEASURES.index(measure)]


def rain_band(prcp: Column) -> Column:
    """'dry', 'light', 'rain' or 'storm', from the rain that those conditions stand for; else 'unknown'."""
    return (F.when(prcp.isNull() | F.isnan(prcp), "unknown").when(prcp <= 0, "dry")
            .when(prcp < _condition("Rain", "prcp"), "light")
            .when(prcp < _condition("Thunderstorm", "prcp"), "rain").otherwise("storm"))


def wind_band(wspd: Column) -> Column:
    """'calm', 'windy' or 'gale', from the wind that rain and storms stand for; else 'unknown'."""
    return (F.when(wspd.isNull() | F.isnan(wspd), "unknown").when(wspd < _condition("Rain", "wspd"), "calm")
            .when(wspd < _condition("Thunderstorm", "wspd"), "windy").otherwise("gale"))


def weather_delay_lift(enriched: DataFrame) -> DataFrame:
    """Late share by rain and wind at the origin, and its ratio to that of dry, calm days."""
    bands = enriched.groupBy(rain_band(F.col("w_prcp")).alias("rain_band"), wind_band(F.col("w_wspd")).alias("wind_band")).agg(
        _n_flights(), _delay_rate())
    fair = (F.col("rain_band") == "dry") & (F.col("wind_band") == "calm")
    fair_rate = F.max(F.when(fair, F.col("delay_rate"))).over(Window.partitionBy())  # over at most 20 rows
    return bands.withColumn("lift", F.try_divide("delay_rate", fair_rate))


def delay_carryover(flights: DataFrame) -> DataFrame:
    """Late share by hour, apart for airports whose earlier flights that day ran late more than usual.

    Flights are counted per airport, day and hour first, so a busy airport is
    a few small rows when the day is put in order.
    """
    hours = cut_lineage(
        flights.select(normalize_code("ORIGIN").alias("airport"), "FL_DATE", _dep_h(), "is_delayed").where("airport <> ''")
        .groupBy("airport", "FL_DATE", "dep_h").agg(_n_flights(), F.sum("is_delayed").alias("late")))
    usual = hours.agg(F.sum("late").alias("late"), F.sum("n_flights").alias("n")).first()
    earlier = Window.partitionBy("airport", "FL_DATE").orderBy("dep_h").rowsBetween(Window.unboundedPreceding, -1)
    seen = hours.select("*", F.sum("n_flights").over(earlier).alias("n_before"), F.sum("late").over(earlier).alias("late_before"))

    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    more_than_usual = (exact(F.col("late_before")) * exact(F.lit(usual["n"] or 0))
                       > exact(F.lit(usual["late"] or 0)) * exact(F.col("n_before")))
    state = F.when(F.col("n_before").isNull(), "first").when(more_than_usual, "disrupted").otherwise("calm")
    return seen.groupBy("dep_h", state.alias("state")).agg(
        F.sum("n_flights").alias("n_flights"), (F.sum("late") / F.sum("n_flights")).alias("delay_rate"))


# Reference SQL (DuckDB dialect) over the stored flight tables.
_CODE = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

DELAY_RATE_BY_ROUTE_MONTH_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + f""",
coded AS (SELECT {_CODE.format('ORIGIN')} AS origin, {_CODE.format('DEST')} AS dest, month, is_delayed FROM clean),
routes AS (SELECT origin, dest, avg(is_delayed) AS route_delay_rate FROM coded GROUP BY ALL),
months AS (SELECT origin, dest, month, count(*) AS n_flights, avg(is_delayed) AS delay_rate FROM coded GROUP BY ALL)
SELECT m.*, r.route_delay_rate FROM months m JOIN routes r
  ON m.origin IS NOT DISTINCT FROM r.origin AND m.dest IS NOT DISTINCT FROM r.dest"""

CARRIER_HOUR_DELAY_MATRIX_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + """
SELECT OP_CARRIER AS carrier, CAST(floor(dep_hour) AS INTEGER) AS dep_h, count(*) AS n_flights,
  avg(is_delayed) AS delay_rate FROM clean GROUP BY ALL"""

WEATHER_DELAY_LIFT_SQL = "WITH " + ENRICHED_CTE_SQL + """,
banded AS (
  SELECT CASE WHEN w_prcp IS NULL OR isnan(w_prcp) THEN 'unknown' WHEN w_prcp <= 0 THEN 'dry' WHEN w_prcp < 12 THEN 'light'
      WHEN w_prcp < 28 THEN 'rain' ELSE 'storm' END AS rain_band,
    CASE WHEN w_wspd IS NULL OR isnan(w_wspd) THEN 'unknown' WHEN w_wspd < 22 THEN 'calm' WHEN w_wspd < 35 THEN 'windy'
      ELSE 'gale' END AS wind_band, is_delayed FROM enriched)
SELECT rain_band, wind_band, count(*) AS n_flights, avg(is_delayed) AS delay_rate,
  avg(is_delayed) / nullif((SELECT avg(is_delayed) FROM banded WHERE rain_band = 'dry' AND wind_band = 'calm'), 0) AS lift
FROM banded GROUP BY ALL"""

DELAY_CARRYOVER_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + f""",
kept AS (SELECT {_CODE.format('ORIGIN')} AS airport, FL_DATE, CAST(floor(dep_hour) AS INTEGER) AS dep_h, is_delayed
  FROM clean WHERE {_CODE.format('ORIGIN')} <> ''),
hours AS (SELECT airport, FL_DATE, dep_h, count(*) AS n, sum(is_delayed) AS late FROM kept GROUP BY ALL),
seen AS (
  SELECT h.dep_h, h.n, h.late, sum(e.n) AS n_before, sum(e.late) AS late_before FROM hours h LEFT JOIN hours e
    ON e.airport = h.airport AND e.FL_DATE = h.FL_DATE AND e.dep_h < h.dep_h
  GROUP BY h.airport, h.FL_DATE, h.dep_h, h.n, h.late)
SELECT dep_h, CASE WHEN n_before IS NULL THEN 'first'
    WHEN late_before * (SELECT count(*) FROM kept) > n_before * (SELECT sum(is_delayed) FROM kept) THEN 'disrupted'
    ELSE 'calm' END AS state,
  sum(n) AS n_flights, sum(late) / sum(n) AS delay_rate FROM seen GROUP BY ALL"""
