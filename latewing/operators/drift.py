"""How far the inputs that a model is asked about differ from those it learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from latewing.operators.features import BASE_NUMERIC, CATEGORICAL, CYCLIC_NUMERIC, WEATHER_NUMERIC

NUMERIC = BASE_NUMERIC + CYCLIC_NUMERIC + WEATHER_NUMERIC


def _value_counts(train: DataFrame, serve: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """Rows on either side per input and value, NULL included."""
    def long(df: DataFrame, side: str) -> DataFrame:
        value = (lambda c: F.round(F.col(c).cast(kind), 9)) if kind == "double" else F.col
        return (df.select(*[value(c).alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
                .select("column_name", "value", *[F.lit(int(s == side)).alias(s) for s in ("train", "serve")]))

    return long(train, "train").unionAll(long(serve, "serve")).groupBy("column_name", "value").agg(
        F.sum("train").alias("train"), F.sum("serve").alias("serve"))


def input_drift(train: DataFrame, serve: DataFrame) -> DataFrame:
    """Per input, the values and missing share on each side, and the distance of the two distributions.

    Numbers: the largest gap between the cumulative shares. Text: half the
    sum of the gaps between the levels' shares. Only distinct values are
    put in order, after their rows have been counted.
    """
    every = Window.partitionBy("column_name")
    up_to = every.orderBy("value")
    present = F.col("value").isNotNull()

    def share(side: str, over: WindowSpec) -> Column:
        return F.try_divide(F.sum(F.when(present, F.col(side))).over(over), F.sum(F.when(present, F.col(side))).over(every))

    numbers = _value_counts(train, serve, NUMERIC, "double").select(
        "*", F.abs(share("train", up_to) - share("serve", up_to)).alias("gap"))
    levels = Window.partitionBy("column_name", "value")
    texts = _value_counts(train, serve, CATEGORICAL, "string").select(
        "*", F.abs(share("train", levels) - share("serve", levels)).alias("gap"))

    def summary(counts: DataFrame, distance: Column) -> DataFrame:
        held = [F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"n_{s}") for s in ("train", "serve")]
        missing = [F.try_divide(F.coalesce(F.sum(F.when(~present, F.col(s))), F.lit(0)), F.sum(s)).alias(f"missing_{s}")
                   for s in ("train", "serve")]
        return counts.groupBy("column_name").agg(*held, *missing, distance.alias("distance"))

    found = summary(numbers, F.max(F.when(present, F.col("gap")))).unionAll(
        summary(texts, F.sum(F.when(present, F.col("gap"))) / 2))
    inputs = train.sparkSession.createDataFrame([(c,) for c in NUMERIC + CATEGORICAL], "column_name string")
    return inputs.join(found, "column_name", "left").fillna(0, ["n_train", "n_serve"])
