"""Great-circle geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres and the kilometre-to-mile factor.
EARTH_RADIUS_KM = 6371.0
KM_TO_MILES = 0.621371


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle miles between two points given in degrees, from the chord between their unit vectors."""
    ends = zip(unit_vector(lat1, lon1), unit_vector(lat2, lon2))
    return chord_miles(F.sqrt(sum(((a - b) * (a - b) for a, b in ends), F.lit(0.0))))


def chord_miles(chord: Column) -> Column:
    """Miles along the earth between two unit vectors whose straight distance is ``chord``."""
    return F.asin(F.least(chord / 2, F.lit(1.0))) * F.lit(2 * EARTH_RADIUS_KM * KM_TO_MILES)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length there orders like great-circle distance."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def haversine_miles_sql(la1: str, lo1: str, la2: str, lo2: str) -> str:
    """The haversine miles formula as DuckDB SQL text."""
    return (
        f"6371.0 * 2 * atan2(sqrt(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2}))"
        f" * pow(sin(radians({lo2} - {lo1}) / 2), 2)), sqrt(greatest(0, 1 - (pow(sin(radians({la2} - {la1}) / 2), 2)"
        f" + cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2))))) * 0.621371")
