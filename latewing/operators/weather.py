"""Daily station weather for the airports and days that flights use.

The lookup is reduced before it meets any flight row: distinct (airport, day)
keys per leg, the nearest station once per airport, then one join to station
days. Only the finished weather table, one row per (airport, day), is joined
back to flights: broadcast where Spark measures it as small, else by a shuffle
join that adaptive execution splits when one airport-day is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.session import cut_lineage
from latewing.operators.geo import nearest_station
from latewing.operators.ranking import label_by_rank_cuts

WEATHER_MEASURES = ("tmax", "tmin", "prcp", "wspd")
# Per leg: flight code column, its coordinates, and the prefix of its weather columns.
LEGS = {
    "origin": ("ORIGIN", "origin_lat", "origin_lon", "w_"),
    "dest": ("DEST", "dest_lat", "dest_lon", "dw_"),
}


def airport_day_keys(processed: DataFrame, cap: int | None = None, seed: int = 42) -> DataFrame:
    """Distinct (leg, airport, day) pairs with their flight counts, optionally capped per leg.

    A NULL code is a value of its own. With a cap below a leg's pair count,
    exactly ``cap`` pairs of that leg are kept by a seeded, partitioning-free
    draw; counts stay the full counts.
    """
    parts = []
    for leg, (code, _, _, _) in LEGS.items():
        parts.append(processed.groupBy(F.col(code).alias("airport"), "FL_DATE")
                     .agg(F.count(F.lit(1)).alias("n_flights"))
                     .select(F.lit(leg).alias("leg"), "airport", "FL_DATE", "n_flights"))
    keys = parts[0].unionByName(parts[1])
    if cap is None:
        return keys
    cuts = {leg: [int(cap)] for leg in LEGS}
    drawn = label_by_rank_cuts(keys, ["leg", "airport", "FL_DATE"], seed, cuts, [1, 0], "leg", "_keep")
    return drawn.filter(F.col("_keep") == 1).drop("_keep")


def approx_airport_day_count(processed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct (airport, day) pairs per leg, and the exact row count.

    HyperLogLog++ sketches merge across tasks, so sizing the lookup costs
    one pass with no shuffle of the keys.
    """
    n_rows = F.count(F.lit(1))
    aggs = [n_rows.alias("n_rows")]
    for leg, (code, _, _, _) in LEGS.items():
        aggs.append(F.approx_count_distinct(F.struct(F.col(code), F.col("FL_DATE")), relative_sd)
                    .alias(leg))
    one = processed.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(leg).alias("leg"), F.col(leg).cast("bigint").alias("approx_pairs"),
                 F.col("n_rows").alias("n_rows")) for leg in LEGS])))


def airport_points(processed: DataFrame) -> DataFrame:
    """Distinct (airport, latitude, longitude) of both legs; a small table of known size.

    It is checkpointed, so the nearest-station search that reads it several
    times never re-reads flight rows.
    """
    parts = [processed.select(F.col(code).alias("airport"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
             for code, lat, lon, _ in LEGS.values()]
    pts = (parts[0].unionByName(parts[1])
           .filter(F.col("airport").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
           .distinct())
    return cut_lineage(pts)


def airport_day_weather(processed: DataFrame, nearest: DataFrame, station_days: DataFrame,
                        leg: str) -> DataFrame:
    """Weather of the nearest station for each distinct (airport, day) of one leg.

    ``nearest`` maps (airport, _lat, _lon) to a station. Keys need a code and
    coordinates. No station row that day means no row; there is no fallback
    to the next station. Measures may be NULL one by one.
    """
    code, lat, lon, _ = LEGS[leg]
    days = (processed.filter(F.col(code).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(F.col(code).alias("airport"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), "FL_DATE")
            .distinct())
    with_station = days.join(nearest.select("airport", "_lat", "_lon", "station_id"),
                             ["airport", "_lat", "_lon"])
    obs = station_days.select("station_id", F.col("obs_date").alias("FL_DATE"),
                              *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES])
    return (with_station.join(obs, ["station_id", "FL_DATE"])
            .select(F.lit(leg).alias("leg"), "airport", "FL_DATE", "station_id", *WEATHER_MEASURES))


def build_airport_weather(processed: DataFrame, stations: DataFrame, station_days: DataFrame) -> DataFrame:
    """Both legs' airport-day weather in one table keyed by (leg, airport, FL_DATE)."""
    nearest = cut_lineage(nearest_station(airport_points(processed), stations, ["airport", "_lat", "_lon"], "_lat", "_lon"))
    return (airport_day_weather(processed, nearest, station_days, "origin")
            .unionByName(airport_day_weather(processed, nearest, station_days, "dest")))


def enrich_flights_weather(processed: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``w_*`` (origin) and ``dw_*`` (destination) daily weather to every flight.

    Both legs use the departure date. The weather table is unique per (leg,
    airport, day), so the row count never changes; missing weather is NULL.
    """
    out = processed
    for leg, (code, _, _, prefix) in LEGS.items():
        w = weather.filter(F.col("leg") == leg).select(
            F.col("airport").alias(f"_{leg}_code"), F.col("FL_DATE").alias(f"_{leg}_date"),
            *[F.col(m).alias(prefix + m) for m in WEATHER_MEASURES])
        out = (out.join(w, (F.col(code) == F.col(f"_{leg}_code")) & (F.col("FL_DATE") == F.col(f"_{leg}_date")),
                        "left").drop(f"_{leg}_code", f"_{leg}_date"))
    return out


def weather_coverage(enriched: DataFrame) -> DataFrame:
    """Rows lacking some or all weather, per leg and over both legs."""
    groups = {"origin": [f"w_{m}" for m in WEATHER_MEASURES],
              "dest": [f"dw_{m}" for m in WEATHER_MEASURES]}
    groups["both"] = groups["origin"] + groups["dest"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for leg, cols in groups.items():
        any_null = F.lit(False)
        all_null = F.lit(True)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
            all_null = all_null & F.col(c).isNull()
        aggs += [F.count_if(any_null).alias(f"{leg}_any"), F.count_if(all_null).alias(f"{leg}_all")]
    one = enriched.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(leg).alias("leg"), F.col("n_rows").alias("n_rows"),
                 F.col(f"{leg}_any").alias("n_missing_any"), F.col(f"{leg}_all").alias("n_missing_all"),
                 F.try_divide(F.col(f"{leg}_any"), F.col("n_rows")).alias("share_missing_any"))
        for leg in groups])))


# Reference SQL (DuckDB dialect): processed flights with coordinates, the
# nearest station by brute force over all stations, and the enriched rows.
def _enriched_cte() -> str:
    from latewing.operators.clean import CLEAN_FLIGHTS_CTE_SQL
    from latewing.functions.geo import haversine_miles_sql as miles
    return CLEAN_FLIGHTS_CTE_SQL + f""",
dim AS (
  SELECT iata_code, arg_min(latitude_deg, airport_id) AS lat, arg_min(longitude_deg, airport_id) AS lon
  FROM airports WHERE iso_country = 'US' AND iata_code IS NOT NULL AND iata_code <> '' GROUP BY iata_code),
processed AS (
  SELECT c.*, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
  FROM clean c LEFT JOIN dim o ON c.ORIGIN = o.iata_code LEFT JOIN dim d ON c.DEST = d.iata_code),
near AS (
  SELECT a.iata_code, arg_min(s.station_id, ({miles('a.lat', 'a.lon', 's.latitude', 's.longitude')}, s.station_id)) AS station_id
  FROM dim a CROSS JOIN stations s GROUP BY a.iata_code),
wx AS (
  SELECT leg, airport, FL_DATE, n.station_id, sd.tmax, sd.tmin, sd.prcp, sd.wspd FROM (
    SELECT DISTINCT 'origin' AS leg, ORIGIN AS airport, FL_DATE FROM processed WHERE ORIGIN IS NOT NULL AND origin_lat IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'dest', DEST, FL_DATE FROM processed WHERE DEST IS NOT NULL AND dest_lat IS NOT NULL) k
  JOIN near n ON n.iata_code = k.airport
  JOIN station_days sd ON sd.station_id = n.station_id AND sd.obs_date = k.FL_DATE),
enriched AS (
  SELECT p.*, o.tmax AS w_tmax, o.tmin AS w_tmin, o.prcp AS w_prcp, o.wspd AS w_wspd,
         d.tmax AS dw_tmax, d.tmin AS dw_tmin, d.prcp AS dw_prcp, d.wspd AS dw_wspd
  FROM processed p
  LEFT JOIN wx o ON o.leg = 'origin' AND o.airport = p.ORIGIN AND o.FL_DATE = p.FL_DATE
  LEFT JOIN wx d ON d.leg = 'dest' AND d.airport = p.DEST AND d.FL_DATE = p.FL_DATE)"""


ENRICHED_CTE_SQL = _enriched_cte()

BUILD_PROCESSED_FLIGHTS_SQL = "WITH " + ENRICHED_CTE_SQL + "\nSELECT * FROM processed"
BUILD_AIRPORT_WEATHER_SQL = "WITH " + ENRICHED_CTE_SQL + "\nSELECT * FROM wx"
ENRICH_FLIGHTS_WEATHER_SQL = "WITH " + ENRICHED_CTE_SQL + "\nSELECT * FROM enriched"
AIRPORT_DAY_KEYS_SQL = "WITH " + ENRICHED_CTE_SQL + """
SELECT 'origin' AS leg, ORIGIN AS airport, FL_DATE, count(*) AS n_flights FROM processed GROUP BY ORIGIN, FL_DATE
UNION ALL
SELECT 'dest', DEST, FL_DATE, count(*) FROM processed GROUP BY DEST, FL_DATE"""
WEATHER_COVERAGE_SQL = "WITH " + ENRICHED_CTE_SQL + """
SELECT 'origin' AS leg, count(*) AS n_rows,
  count(*) FILTER (WHERE w_tmax IS NULL OR w_tmin IS NULL OR w_prcp IS NULL OR w_wspd IS NULL) AS n_missing_any,
  count(*) FILTER (WHERE w_tmax IS NULL AND w_tmin IS NULL AND w_prcp IS NULL AND w_wspd IS NULL) AS n_missing_all,
  count(*) FILTER (WHERE w_tmax IS NULL OR w_tmin IS NULL OR w_prcp IS NULL OR w_wspd IS NULL) / count(*) AS share_missing_any
FROM enriched
UNION ALL
SELECT 'dest', count(*),
  count(*) FILTER (WHERE dw_tmax IS NULL OR dw_tmin IS NULL OR dw_prcp IS NULL OR dw_wspd IS NULL),
  count(*) FILTER (WHERE dw_tmax IS NULL AND dw_tmin IS NULL AND dw_prcp IS NULL AND dw_wspd IS NULL),
  count(*) FILTER (WHERE dw_tmax IS NULL OR dw_tmin IS NULL OR dw_prcp IS NULL OR dw_wspd IS NULL) / count(*)
FROM enriched
UNION ALL
SELECT 'both', count(*),
  count(*) FILTER (WHERE w_tmax IS NULL OR w_tmin IS NULL OR w_prcp IS NULL OR w_wspd IS NULL
                      OR dw_tmax IS NULL OR dw_tmin IS NULL OR dw_prcp IS NULL OR dw_wspd IS NULL),
  count(*) FILTER (WHERE w_tmax IS NULL AND w_tmin IS NULL AND w_prcp IS NULL AND w_wspd IS NULL
                      AND dw_tmax IS NULL AND dw_tmin IS NULL AND dw_prcp IS NULL AND dw_wspd IS NULL),
  count(*) FILTER (WHERE w_tmax IS NULL OR w_tmin IS NULL OR w_prcp IS NULL OR w_wspd IS NULL
                      OR dw_tmax IS NULL OR dw_tmin IS NULL OR dw_prcp IS NULL OR dw_wspd IS NULL) / count(*)
FROM enriched"""
