"""Airport dimension, coordinates, route distances and the nearest weather station.

Airport and station lists are small and bounded (three-letter codes allow at
most 17,576 airports), so they reach flight rows through size-checked
broadcast joins. The nearest-station search never forms all airport-station
pairs: it joins on cells of a grid over the unit sphere and widens the grid
only for airports whose nearest candidate is not yet provably the nearest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.geo import chord_miles, haversine_miles, unit_vector
from latewing.functions.parsing import normalize_code
from latewing.session import cut_lineage

AIRPORT_COLUMNS = ("airport_id", "iata_code", "iso_country", "latitude_deg", "longitude_deg")


def scan_airports(airports: DataFrame) -> DataFrame:
    """Code, country and coordinates of every airport row, coordinates as numbers."""
    missing = [c for c in ("iata_code", "latitude_deg", "longitude_deg") if c not in airports.columns]
    if missing:
        raise ValueError(f"Airport table lacks columns {missing}")
    return airports.select(
        F.col("airport_id").cast("bigint"), F.col("iata_code").cast("string"),
        F.col("iso_country").cast("string"),
        F.col("latitude_deg").cast("string").try_cast("double").alias("latitude_deg"),
        F.col("longitude_deg").cast("string").try_cast("double").alias("longitude_deg"))


def airport_dimension(airports: DataFrame, country: str | None = "US", normalize: bool = True) -> DataFrame:
    """One coordinate pair per airport code; the smallest ``airport_id`` wins.

    With ``normalize`` codes are trimmed and upper-cased before choosing, so
    ``' abc'`` and ``'ABC'`` are one code; without it codes are taken as is.
    NULL or empty codes are dropped. ``country`` filters on ``iso_country``
    exactly; ``None`` keeps every country.
    """
    a = scan_airports(airports)
    if country is not None:
        a = a.filter(F.col("iso_country") == F.lit(country))
    code = normalize_code("iata_code") if normalize else F.col("iata_code")
    a = a.select(code.alias("iata_code"), "airport_id", "latitude_deg", "longitude_deg")
    a = a.filter(F.col("iata_code").isNotNull() & (F.col("iata_code") != ""))
    best = F.min_by(F.struct("airport_id", "latitude_deg", "longitude_deg"), F.col("airport_id"))
    return (a.groupBy("iata_code").agg(best.alias("b"))
            .select("iata_code", "b.airport_id", "b.latitude_deg", "b.longitude_deg"))


def join_airport_coords(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add origin and destination coordinates by exact code; unknown codes get NULLs.

    The dimension is unique per code, so the row count never changes.
    """
    dim = dimension.select("iata_code", "latitude_deg", "longitude_deg")
    o = dim.select(F.col("iata_code").alias("_o_code"), F.col("latitude_deg").alias("origin_lat"),
                   F.col("longitude_deg").alias("origin_lon"))
    d = dim.select(F.col("iata_code").alias("_d_code"), F.col("latitude_deg").alias("dest_lat"),
                   F.col("longitude_deg").alias("dest_lon"))
    return (flights.join(o, flights["ORIGIN"] == o["_o_code"], "left")
            .join(d, F.col("DEST") == d["_d_code"], "left")
            .drop("_o_code", "_d_code"))


def route_miles(pairs: DataFrame, dimension: DataFrame, origin: str = "ORIGIN", dest: str = "DEST") -> DataFrame:
    """Add ``miles`` between trimmed, upper-cased codes via the airport dimension.

    NULL when a code is NULL, blank or unknown, or both codes are equal.
    """
    dim = dimension.select("iata_code", "latitude_deg", "longitude_deg")
    o = dim.select(F.col("iata_code").alias("_oc"), F.col("latitude_deg").alias("_olat"),
                   F.col("longitude_deg").alias("_olon"))
    d = dim.select(F.col("iata_code").alias("_dc"), F.col("latitude_deg").alias("_dlat"),
                   F.col("longitude_deg").alias("_dlon"))
    p = pairs.select("*", normalize_code(origin).alias("_on"), normalize_code(dest).alias("_dn"))
    j = p.join(o, p["_on"] == o["_oc"], "left").join(d, F.col("_dn") == d["_dc"], "left")
    ok = (F.col("_oc").isNotNull() & F.col("_dc").isNotNull() & (F.col("_on") != F.col("_dn"))
          & F.col("_olat").isNotNull() & F.col("_dlat").isNotNull())
    miles = F.when(ok, haversine_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon")))
    return j.select(*pairs.columns, miles.alias("miles"))


def route_distance(raw_flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Great-circle miles and raw row count for every distinct (ORIGIN, DEST) text pair."""
    pairs = raw_flights.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("n_flights"))
    return route_miles(pairs, dimension).select("ORIGIN", "DEST", "miles", "n_flights")


def reported_vs_great_circle(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean reported distance against great-circle miles per normalised route.

    Flights are first reduced to one row per normalised route (a partial
    aggregation), and only those rows meet the airport dimension.
    """
    per = (clean.filter(F.col("DISTANCE").isNotNull())
           .groupBy(normalize_code("ORIGIN").alias("origin"), normalize_code("DEST").alias("dest"))
           .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("DISTANCE").alias("mean_reported")))
    withmiles = route_miles(per, dimension, "origin", "dest").filter(F.col("miles").isNotNull())
    return withmiles.select("origin", "dest", "n_flights", "mean_reported", "miles",
                            (F.col("mean_reported") / F.col("miles")).alias("ratio"))


# Finest grid cell edge on the unit sphere (about 400 km of chord); each
# widening step doubles it until one cell neighbourhood covers the sphere.
_BASE_CELL = 1.0 / 16.0
_COVERS_SPHERE = 4.0


def _cells(df: DataFrame, x: str, y: str, z: str, size: float) -> list:
    return [F.floor(F.col(c) / F.lit(size)).alias(f"_c{i}") for i, c in enumerate((x, y, z))]


def nearest_station(points: DataFrame, stations: DataFrame, keys: list[str],
                    lat: str = "latitude_deg", lon: str = "longitude_deg") -> DataFrame:
    """The single closest station (by great-circle miles, ties to the smaller id) per point.

    ``points`` holds ``keys`` plus coordinates; ``stations`` holds
    ``station_id, latitude, longitude``. Points with missing coordinates are
    skipped. Each round joins points to stations in the 27 grid cells around
    them. A candidate whose chord distance is within one cell edge is provably
    the nearest: any station outside those cells is more than a cell edge
    away. Unresolved points move to a grid twice as coarse; the last grid's
    neighbourhood covers the whole sphere, so every point is resolved.
    """
    px, py, pz = unit_vector(F.col(lat), F.col(lon))
    pts = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .select(*keys, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"),
                   px.alias("_px"), py.alias("_py"), pz.alias("_pz")))
    sx, sy, sz = unit_vector(F.col("latitude"), F.col("longitude"))
    sts = (stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("station_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"),
                   sx.alias("_sx"), sy.alias("_sy"), sz.alias("_sz")))
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    resolved_parts = []
    pending = pts
    size = _BASE_CELL
    while True:
        final = size >= _COVERS_SPHERE
        probe = (pending.select("*", *_cells(pending, "_px", "_py", "_pz", size))
                 .select("*", F.explode(offsets).alias("_off"))
                 .select(*keys, "_plat", "_plon", "_px", "_py", "_pz",
                         (F.col("_c0") + F.col("_off")[0]).alias("_k0"),
                         (F.col("_c1") + F.col("_off")[1]).alias("_k1"),
                         (F.col("_c2") + F.col("_off")[2]).alias("_k2")))
        grid = sts.select("station_id", "_slat", "_slon", "_sx", "_sy", "_sz",
                          *[c.alias(f"_k{i}") for i, c in enumerate(_cells(sts, "_sx", "_sy", "_sz", size))])
        cand = probe.join(grid, ["_k0", "_k1", "_k2"])
        chord = F.sqrt(F.pow(F.col("_px") - F.col("_sx"), 2) + F.pow(F.col("_py") - F.col("_sy"), 2)
                       + F.pow(F.col("_pz") - F.col("_sz"), 2))
        best = (cand.select(*keys, F.struct(chord_miles(chord).alias("miles"), F.col("station_id"),
                                            chord.alias("chord")).alias("_b"))
                .groupBy(*keys).agg(F.min("_b").alias("_b")))
        # Stored, so that later rounds don't repeat the search.
        done = cut_lineage(best if final else best.filter(F.col("_b.chord") <= F.lit(size)))
        resolved_parts.append(done.select(*keys, F.col("_b.station_id").alias("station_id"),
                                          F.col("_b.miles").alias("miles")))
        if final:
            break
        pending = pending.join(done.select(*keys), keys, "left_anti")
        if pending.limit(1).count() == 0:
            break
        size *= 2.0
    out = resolved_parts[0]
    for part in resolved_parts[1:]:
        out = out.unionByName(part)
    return out


def nearest_station_per_airport(airports: DataFrame, stations: DataFrame, country: str = "US") -> DataFrame:
    """The closest station to every code of the normalised airport dimension."""
    dim = airport_dimension(airports, country)
    return nearest_station(dim, stations, ["iata_code"]).select("iata_code", "station_id", "miles")


# Reference SQL (DuckDB dialect) for the airport lookups.
AIRPORT_DIMENSION_SQL = """
SELECT code AS iata_code, min(airport_id) AS airport_id, arg_min(latitude_deg, airport_id) AS latitude_deg,
  arg_min(longitude_deg, airport_id) AS longitude_deg
FROM (SELECT upper(regexp_replace(iata_code, '^\\s+|\\s+$', '', 'g')) AS code, * FROM airports WHERE iso_country = 'US')
WHERE code IS NOT NULL AND code <> '' GROUP BY code"""


def _route_sql(pairs: str, o: str, d: str) -> str:
    from latewing.functions.geo import haversine_miles_sql as _miles_sql
    return f"""WITH dim AS ({AIRPORT_DIMENSION_SQL}), pairs AS ({pairs}),
j AS (
  SELECT p.*, a.latitude_deg AS olat, a.longitude_deg AS olon, b.latitude_deg AS dlat, b.longitude_deg AS dlon,
    upper(regexp_replace({o}, '^\\s+|\\s+$', '', 'g')) AS o_n, upper(regexp_replace({d}, '^\\s+|\\s+$', '', 'g')) AS d_n
  FROM pairs p
  LEFT JOIN dim a ON a.iata_code = upper(regexp_replace(p.{o}, '^\\s+|\\s+$', '', 'g'))
  LEFT JOIN dim b ON b.iata_code = upper(regexp_replace(p.{d}, '^\\s+|\\s+$', '', 'g')))
SELECT *, CASE WHEN olat IS NOT NULL AND dlat IS NOT NULL AND o_n <> d_n
               THEN {_miles_sql('olat', 'olon', 'dlat', 'dlon')} END AS miles FROM j"""


def _raw_pairs() -> str:
    from latewing.operators.clean import RAW_FLIGHTS_SQL
    return "WITH " + RAW_FLIGHTS_SQL + " SELECT ORIGIN, DEST, count(*) AS n_flights FROM raw GROUP BY ORIGIN, DEST"


ROUTE_DISTANCE_SQL = _route_sql(_raw_pairs(), "ORIGIN", "DEST")


def _reported_pairs() -> str:
    from latewing.operators.clean import CLEAN_FLIGHTS_CTE_SQL
    return ("WITH " + CLEAN_FLIGHTS_CTE_SQL + " SELECT upper(regexp_replace(ORIGIN, '^\\s+|\\s+$', '', 'g')) AS origin,"
            " upper(regexp_replace(DEST, '^\\s+|\\s+$', '', 'g')) AS dest, count(*) AS n_flights,"
            " avg(DISTANCE) AS mean_reported FROM clean WHERE DISTANCE IS NOT NULL GROUP BY 1, 2")


REPORTED_VS_GREAT_CIRCLE_SQL = ("SELECT origin, dest, n_flights, mean_reported, miles, mean_reported / miles AS ratio FROM ("
                                + _route_sql(_reported_pairs(), "origin", "dest") + ") WHERE miles IS NOT NULL")


def _nearest_sql() -> str:
    from latewing.functions.geo import haversine_miles_sql as _miles_sql
    m = _miles_sql("a.latitude_deg", "a.longitude_deg", "s.latitude", "s.longitude")
    return f"""WITH dim AS ({AIRPORT_DIMENSION_SQL})
SELECT a.iata_code, arg_min(s.station_id, ({m}, s.station_id)) AS station_id, min({m}) AS miles
FROM dim a CROSS JOIN stations s GROUP BY a.iata_code"""


NEAREST_STATION_SQL = _nearest_sql()
SCAN_AIRPORTS_SQL = "SELECT airport_id, iata_code, iso_country, latitude_deg, longitude_deg FROM airports"
