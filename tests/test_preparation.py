"""Fitted preparation, weather lookups, sorting and stored models on small rows with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from latewing.operators import features as fe
from latewing.operators import models as ml
from latewing.operators import profile
from latewing.plans import ingest


def _hours(spark):
    rows = [(0, 1.0, None), (0, 3.0, None), (0, None, None), (1, 10.0, None), (0, 4.0, None)]
    return spark.createDataFrame(rows, "is_delayed int, dep_hour double, w_tmax double")


def test_medians_scales_and_numeric_slots(spark):
    df = _hours(spark)
    medians = fe.median_stats(df, ["dep_hour"])
    assert medians == {"dep_hour": {"median": 3.5, "n_missing": 1}}
    # Filled: 1, 3, 3.5, 4, 10.
    assert fe.robust_stats(df, medians) == {"dep_hour": {"median": 3.5, "q25": 3.0, "q75": 4.0, "scale": 1.0}}
    encoder = fe.FlightEncoder(numericCols=["dep_hour"], categoricalCols=[]).fit(df)
    assert encoder.slots() == [(0, "num__dep_hour", "dep_hour")]
    got = [r.features[0] for r in encoder.with_feature_array(df).collect()]
    assert got == [-2.5, -0.5, 0.0, 6.5, 0.5]


def test_constant_input_keeps_scale_one(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert fe.robust_stats(df, fe.median_stats(df, ["x"]))["x"]["scale"] == 1.0


def test_inputs_without_values_are_left_out(spark):
    numeric, categorical = fe.feature_columns(_hours(spark).withColumn("w_prcp", F.lit(0.0)))
    assert numeric == ["dep_hour", "month", "day_of_week", "DISTANCE", "w_prcp"]
    assert categorical == ["OP_CARRIER", "ORIGIN", "DEST"]


def test_class_weights_balance(spark):
    got = fe.class_weights(_hours(spark))
    assert got == {0: {"n": 4, "weight": 0.625}, 1: {"n": 1, "weight": 2.5}}


def test_copies_of_a_row_are_sorted_by_several_tasks(spark):
    copies = spark.range(0, 200_000, numPartitions=4).select(
        F.lit("a.csv").alias("source_file"), F.lit(5).cast("long").alias("line_no"), F.lit("2025-01-02").alias("FL_DATE"))
    ends = spark.createDataFrame([("a.csv", 9, "2025-01-01"), ("a.csv", 1, None)],
                                 "source_file string, line_no long, FL_DATE string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = profile.sort_by_time(copies.union(ends))
        assert got.select(F.spark_partition_id().alias("p")).distinct().count() > 2
    finally:
        spark.conf.set(setting, before)
    total = got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
    assert tuple(total) == (1, 200_002, 200_002)
    assert {r.line_no: r.pos for r in got.where("line_no <> 5").collect()} == {9: 1, 1: 200_002}


def test_each_raw_value_is_parsed_once(spark):
    from latewing.operators.clean import clean_flights
    names = ["FL_DATE", "OP_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME", "ARR_DELAY", "CANCELLED", "DIVERTED", "DISTANCE"]
    raw = spark.range(1).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"),
                                *[F.concat(F.lit(n), F.col("id")).alias(n) for n in names])
    plan = clean_flights(raw.localCheckpoint())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(CRS_DEP_TIME") == 1 and plan.count("RLIKE(ARR_DELAY") == 1


def test_training_rows_load_only_the_columns_that_are_used(spark, sf0001):
    from latewing.plans import training
    rows = training.training_rows(spark, sf0001)
    train, _, _ = training.split_parts(rows, with_tune=True)
    assert rows.inputFiles() and train.inputFiles()
    plan = train.agg(F.sum("DISTANCE"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<DISTANCE:double,split:string>" in plan


def test_flights_are_not_shuffled_for_their_weather(spark, sf0001):
    plan = ingest.enriched_flights(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
