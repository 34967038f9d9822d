"""Edge cases of single operators on small hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from latewing.functions.parsing import hhmm_to_hour, flag_is_zero, delay_label, parse_flight_date
from latewing.operators import clean, evaluate, geo, profile
from latewing.functions.parsing import parse_number
from latewing.sources.flights import normalized_names

RAW_SCHEMA = ("source_file string, line_no bigint, FL_DATE string, OP_CARRIER string, ORIGIN string, DEST string, "
              "CRS_DEP_TIME string, ARR_DELAY string, CANCELLED string, DIVERTED string, DISTANCE string")


def test_header_normalisation():
    assert normalized_names([" Flight  No "]) == ["Flight_No"]
    names = normalized_names(["Reporting_Airline", "IATA_Code_Marketing_Airline"])
    assert names == ["OP_CARRIER", "IATA_Code_Marketing_Airline"]
    assert normalized_names(["OP_CARRIER", "Reporting_Airline"]) == ["OP_CARRIER", "Reporting_Airline"]
    assert normalized_names(["Origin", "ORIGIN"])[1] != "ORIGIN" or normalized_names(["Origin", "ORIGIN"])[0] != "ORIGIN"


def test_hhmm(spark):
    vals = ["0", "5", "925.9", "2359", "2400", "960", "-1", "abc", "0630", "630", "630.0", "NaN", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = {r.s: r.h for r in df.select("s", hhmm_to_hour("s").alias("h")).collect()}
    assert got["0"] == 0.0 and got["5"] == pytest.approx(5 / 60)
    assert got["925.9"] == pytest.approx(9 + 25 / 60) and got["2359"] == pytest.approx(23 + 59 / 60)
    assert got["0630"] == got["630"] == got["630.0"] == 6.5
    for bad in ("2400", "960", "-1", "abc", "NaN", "", None):
        assert got[bad] is None


def test_flags_label_and_dates(spark):
    df = spark.createDataFrame([(None, "15", "2024-03-05"), ("x", "15.5", "3/5/2024"), ("1.00", None, "2024-02-30"),
                                ("0.00", "NaN", "3/5/2024 12:00:00 AM")], "f string, d string, t string")
    rows = df.select(flag_is_zero("f").alias("z"), delay_label(F.col("d").try_cast("double")).alias("y"),
                     parse_flight_date("t").alias("dt")).collect()
    assert [r.z for r in rows] == [True, True, False, True]
    assert [r.y for r in rows][:3] == [0, 1, 0]
    assert rows[2].dt is None and str(rows[0].dt) == str(rows[1].dt) == str(rows[3].dt) == "2024-03-05"


def test_clean_keeps_and_drops(spark):
    rows = [("f", 1, "2024-01-15", " AA ", "JFK", "LAX", "630", "20", "0", "0", None),   # kept, distance missing
            ("f", 2, "2024-01-15", "AA", "JFK", "LAX", "630", None, "0", "0", "100"),    # no delay
            ("f", 3, "bad", "AA", "JFK", "LAX", "630", "5", "0", "0", "100"),           # bad date
            ("f", 4, "2024-01-15", "AA", "JFK", "LAX", "2400", "5", "0", "0", "100"),   # bad time
            ("f", 5, "2024-01-15", "AA", None, "LAX", "630", "5", "1.00", "0", "100"),  # cancelled
            ("f", 6, "2024-01-15", None, None, "LAX", "630", "5", "x", None, "100")]    # kept, flags unreadable
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = {r.line_no: r for r in clean.clean_flights(raw).collect()}
    assert set(kept) == {1, 6}
    assert kept[1].OP_CARRIER == "AA" and kept[1].DISTANCE is None and kept[1].is_delayed == 1
    assert kept[1].day_of_week == 0 and kept[1].month == 1
    assert kept[6].ORIGIN is None and kept[6].OP_CARRIER is None
    reasons = {r.line_no: r.reason for r in clean.cleaning_rejects(raw).collect()}
    assert reasons == {2: "no_delay", 3: "bad_date", 4: "bad_time", 5: "cancelled"}


def _airports(spark):
    rows = [(1, "JFK", "US", 40.639751, -73.778925), (2, " lax", "US", 33.942536, -118.408075),
            (3, "JFK", "US", 10.0, 10.0), (4, "YYZ", "CA", 43.6, -79.6), (5, "", "US", 1.0, 1.0)]
    return spark.createDataFrame(rows, "airport_id bigint, iata_code string, iso_country string, "
                                       "latitude_deg double, longitude_deg double")


def test_airport_dimension_and_distance(spark):
    dim = geo.airport_dimension(_airports(spark))
    got = {r.iata_code: r.airport_id for r in dim.collect()}
    assert got == {"JFK": 1, "LAX": 2}
    pairs = spark.createDataFrame([(" jfk ", "LAX"), ("JFK", "JFK"), ("JFK", ""), ("JFK", "YYZ"), (None, "LAX")],
                                  "ORIGIN string, DEST string")
    miles = [r.miles for r in geo.route_miles(pairs, dim).collect()]
    assert miles[0] == pytest.approx(2469.4526, abs=1e-3)
    assert miles[1:] == [None, None, None, None]


def test_coordinates_join_keeps_rows(spark):
    flights = spark.createDataFrame([("JFK", "LAX"), ("YYZ", "JFK"), ("jfk", "ZZZ")], "ORIGIN string, DEST string")
    dim = geo.airport_dimension(_airports(spark), "US", normalize=False)
    out = geo.join_airport_coords(flights, dim).collect()
    assert len(out) == 3
    assert out[0].origin_lat == pytest.approx(40.639751) and out[1].origin_lat is None and out[2].origin_lat is None


def test_nearest_station_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    pts = [(f"P{i}", rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(60)]
    sts = [(f"S{i:03d}", rnd.uniform(-85, 85), rnd.uniform(-180, 180)) for i in range(40)]
    sts.append(("S999", sts[0][1], sts[0][2]))  # an exact tie with S000
    p = spark.createDataFrame(pts, "code string, latitude_deg double, longitude_deg double")
    s = spark.createDataFrame(sts, "station_id string, latitude double, longitude double")
    got = {r.code: r.station_id for r in geo.nearest_station(p, s, ["code"]).collect()}
    brute = {}
    for code, la, lo in pts:
        brute[code] = min(sts, key=lambda st: (_miles(la, lo, st[1], st[2]), st[0]))[0]
    assert got == brute


def _miles(la1, lo1, la2, lo2):
    """Miles by the spherical law of cosines."""
    a, b, turn = math.radians(la1), math.radians(la2), math.radians(lo2 - lo1)
    cosine = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(turn)
    return math.acos(max(-1.0, min(1.0, cosine))) * 6371.0 * 0.621371


def test_numbers_take_no_type_suffix(spark):
    texts = ["12", " -3.5 ", "1e2", ".5", "12d", "630D", "12f", "NaN", "NA", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", parse_number("t").alias("v")).orderBy("i").collect()
    assert [r.v for r in got] == [12.0, -3.5, 100.0, 0.5] + [None] * 7


def test_fences_and_outliers(spark):
    df = spark.createDataFrame([(float(v), 0.0) for v in [1, 2, 3, 4, 100]] + [(4.0 + 1.5 * 2, 0.0)],
                               "x double, z double")
    out = {r.column_name: r for r in profile.iqr_outliers(df, ["x", "z"]).collect()}
    assert "z" not in out                      # IQR 0 gives no row
    assert out["x"].outliers == 1              # 100 only; the value on the fence is not an outlier
    box = {r.feature: r for r in profile.boxplot_stats(df, ["x", "z"]).collect()}
    assert box["z"].n_outliers == 0 and box["x"].whisker_high == 7.0
    summary = {r.column_name: r for r in profile.numeric_summary(
        spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"]).collect()}
    assert summary["x"].q25 == 1.75


def test_threshold_sweep_rules(spark):
    none_late = spark.createDataFrame([("m", 0.9, 0), ("m", 0.1, 0)], "model_id string, p double, is_delayed int")
    best = evaluate.threshold_sweep(none_late).filter("is_best").collect()
    assert [r.cutoff for r in best] == [0.5]
    tie = spark.createDataFrame([("m", 0.9, 1), ("m", 0.1, 0)], "model_id string, p double, is_delayed int")
    best = evaluate.threshold_sweep(tie).filter("is_best").collect()
    assert [r.cutoff for r in best] == [0.2]


def test_band_minutes_advice(spark):
    df = spark.createDataFrame([(0.58, 0.55), (0.02, 0.5), (1.0, 0.5), (1.5, 0.5), (None, 0.5)], "p double, t double")
    rows = df.select(evaluate.risk_band(F.col("p"), F.col("t")).alias("b"),
                     evaluate.expected_delay_minutes(F.col("p")).alias("m"),
                     evaluate.recommendation_level(F.col("p")).alias("a")).collect()
    assert rows[0].b == "moderate" and rows[0].a == "elevated"
    assert rows[1].m is None and rows[2].m == pytest.approx(110.0) and rows[3].m == pytest.approx(110.0)
    assert rows[4].b is None and rows[4].m is None and rows[4].a is None
