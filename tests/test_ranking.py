"""Exact seeded draws, splits and folds: sizes, class shares, copies, partition independence."""

import math

from pyspark.sql import functions as F

from latewing.operators import ranking


def _rows(spark, n=2000, copies=300):
    # A made-up table: unique rows plus one row repeated many times (a group of copies).
    data = [(f"f{i % 7}", i, i % 5 == 0) for i in range(n)] + [("hot", -1, True)] * copies
    return spark.createDataFrame(data, "source_file string, line_no bigint, late boolean").withColumn(
        "is_delayed", F.col("late").cast("int")).drop("late")


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sample_exact_and_partition_free(spark):
    df = _rows(spark)
    total = df.count()
    for n in (1, 17, 1000, 2200):
        a = ranking.sample_rows(df, n, 5, ["source_file", "line_no"])
        b = ranking.sample_rows(df.repartition(13), n, 5, ["source_file", "line_no"])
        assert a.count() == min(n, total)
        assert _multiset(a, df.columns) == _multiset(b, df.columns)
    assert ranking.sample_rows(df, None).count() == total
    assert ranking.sample_rows(df, total + 5).count() == total


def test_stratified_split_quotas(spark):
    df = _rows(spark)
    n = df.count()
    split = ranking.stratified_split(df, "is_delayed", ["source_file", "line_no"], 3, 0.2, 0.15)
    counts = {(r.split, r.is_delayed): r["count"] for r in split.groupBy("split", "is_delayed").count().collect()}
    n_test = math.ceil(0.2 * n)
    assert sum(v for (s, _), v in counts.items() if s == "test") == n_test
    m = n - n_test
    assert sum(v for (s, _), v in counts.items() if s == "tune") == math.ceil(0.15 * m)
    assert sum(counts.values()) == n
    pos = df.filter("is_delayed = 1").count()
    assert abs(counts[("test", 1)] - n_test * pos / n) < 1
    again = ranking.stratified_split(df.repartition(9), "is_delayed", ["source_file", "line_no"], 3, 0.2, 0.15)
    assert _multiset(split, split.columns) == _multiset(again, again.columns)


def test_folds_balanced(spark):
    df = _rows(spark)
    folds = ranking.fold_assignment(df, "is_delayed", ["source_file", "line_no"], 11)
    sizes = {}
    for r in folds.groupBy("is_delayed", "fold").count().collect():
        sizes.setdefault(r.is_delayed, []).append(r["count"])
    for v in sizes.values():
        assert len(v) == 3 and max(v) - min(v) <= 1
    assert folds.count() == df.count()


def test_apportion_largest_remainder():
    assert ranking.apportion({"a": 5, "b": 5}, 3) in ({"a": 2, "b": 1}, {"a": 1, "b": 2})
    assert ranking.apportion({"a": 7, "b": 3}, 5) == {"a": 4, "b": 1} or ranking.apportion({"a": 7, "b": 3}, 5) == {"a": 3, "b": 2}
    assert sum(ranking.apportion({"a": 11, "b": 29, "c": 60}, 37).values()) == 37


def test_labels_of_distinct_rows_need_no_join_or_shuffle(spark):
    df = spark.range(300_000).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"), (F.col("id") % 5 == 0).cast("int").alias("is_delayed"))
    for labelled in (ranking.stratified_split(df, "is_delayed", ["source_file", "line_no"], 3),
                     ranking.fold_assignment(df, "is_delayed", ["source_file", "line_no"], 3)):
        plan = labelled._jdf.queryExecution().optimizedPlan().toString()
        assert not any(step in plan for step in ("Join", "Aggregate", "Repartition"))
        assert labelled.select("line_no").distinct().count() == labelled.count() == 300_000
