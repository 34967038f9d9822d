"""Raw CSV folders with mixed header styles, and gzip CSV round trips."""

import pytest
from pyspark.sql import functions as F

from latewing.operators.ranking import sample_rows, stratified_split
from latewing.sources.flights import scan_flight_csvs
from latewing.sources.sinks import write_table


def test_mixed_header_csv_folder(spark, tmp_path):
    # Made-up on-time lines in the current and the older header style.
    new = tmp_path / "in" / "2024" / "01"
    new.mkdir(parents=True)
    (new / "ontime.csv").write_text(
        "FL_DATE,OP_CARRIER,ORIGIN,DEST,CRS_DEP_TIME,ARR_DELAY,CANCELLED,DIVERTED,DISTANCE\n"
        "2024-01-15,AA,JFK,LAX,630,20.00,0.00,0.00,2475.00\n"
        "2024-01-16,DL,ATL,\"BOS\",1545,,1.00,0.00,946.00\n")
    (tmp_path / "in" / "legacy.CSV").write_text(
        "FlightDate,Reporting_Airline,IATA_Code_Marketing_Airline,Origin,Dest,CRSDepTime,ArrDelay,Cancelled,Diverted,Distance\n"
        "1/17/2024 12:00:00 AM,UA,AA,SFO,DEN,900,-3.00,0.00,0.00,967.00\n")
    (tmp_path / "in" / "README_notes.csv").write_text("not,a,flight,file\n")
    df = scan_flight_csvs(spark, str(tmp_path / "in"))
    rows = {r.ORIGIN: r for r in df.collect()}
    assert set(rows) == {"JFK", "ATL", "SFO"}
    assert rows["SFO"].OP_CARRIER == "UA" and rows["SFO"].IATA_Code_Marketing_Airline == "AA"
    assert rows["SFO"].FL_DATE == "1/17/2024 12:00:00 AM" and rows["ATL"].ARR_DELAY is None
    assert rows["JFK"].IATA_Code_Marketing_Airline is None and rows["JFK"].source_file.endswith("ontime.csv")


def test_folder_without_flight_csvs(spark, tmp_path):
    (tmp_path / "ReadMe.csv").write_text("nothing\n")
    with pytest.raises(FileNotFoundError):
        scan_flight_csvs(spark, str(tmp_path))
    (tmp_path / "x.csv").write_text("FL_DATE,ORIGIN\n2024-01-01,JFK\n")
    with pytest.raises(ValueError, match="ARR_DELAY.*OP_CARRIER"):
        scan_flight_csvs(spark, str(tmp_path))


def test_gzip_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "k int, s string, v double")
    path = str(tmp_path / "out")
    write_table(df, path, "csv")
    back = spark.read.option("header", "true").schema(df.schema).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert any(p.name.endswith(".csv.gz") for p in (tmp_path / "out").iterdir())


def test_numbering_lines_shuffles_none_of_them(spark, tmp_path):
    from latewing.sources.flights import numbered_lines
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("h\n1\n2\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = numbered_lines(spark, str(tmp_path))
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.line_no for r in lines.collect()) == [1, 1, 2, 2, 3, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
