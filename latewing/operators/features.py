"""Model inputs: column choice, correlation pruning, fitted preparation, class weights.

All statistics are single global aggregates over the training rows (exact
medians and quartiles with ``percentile``, pair correlations with sample
covariances, level counts with a grouped count); only the fitted numbers and
the level vocabulary reach the driver. ``FlightEncoder`` is a Spark ML
estimator whose fitted model writes the feature vector with plain Column
expressions, and saves and loads with the rest of a ``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE_NUMERIC = ("dep_hour", "month", "day_of_week", "DISTANCE")
CYCLIC_NUMERIC = ("dep_hour_sin", "dep_hour_cos")
WEATHER_NUMERIC = ("w_tmax", "w_tmin", "w_prcp", "w_wspd", "dw_tmax", "dw_tmin", "dw_prcp", "dw_wspd")
CATEGORICAL = ("OP_CARRIER", "ORIGIN", "DEST")
CORRELATION_LIMIT = 0.9
MAX_CATEGORIES = 50
# Vocabularies up to this many levels are sent to every task; longer ones are shuffled.
MAX_BROADCAST_LEVELS = 100_000


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Ordered numeric and categorical inputs present in ``df``.

    Weather columns count only when they hold at least one value, judged in
    one aggregate over all rows.
    """
    numeric = [c for c in BASE_NUMERIC]
    numeric += [c for c in CYCLIC_NUMERIC if c in df.columns]
    weather = [c for c in WEATHER_NUMERIC if c in df.columns]
    if weather:
        row = df.agg(*[F.count(c).alias(c) for c in weather]).first()
        numeric += [c for c in weather if row[c] > 0]
    return numeric, list(CATEGORICAL)


def feature_column_table(df: DataFrame) -> DataFrame:
    """The chosen inputs as (kind, ordinal, column_name) rows."""
    numeric, categorical = feature_columns(df)
    rows = [("numeric", i, c) for i, c in enumerate(numeric)] + \
           [("categorical", i, c) for i, c in enumerate(categorical)]
    return df.sparkSession.createDataFrame(rows, "kind string, ordinal int, column_name string")


def prune_correlated(df: DataFrame, numeric: list[str], limit: float = CORRELATION_LIMIT) -> list[dict]:
    """Drop a column when |r| with any earlier column exceeds ``limit``.

    Earlier columns count even when they are dropped themselves; an undefined
    r never drops. Returns one record per column with ordinal, kept and the
    largest defined |r| with an earlier column.
    """
    from latewing.operators.profile import pair_moments, pearson

    pairs = [(numeric[i], numeric[j]) for j in range(len(numeric)) for i in range(j)]
    moments = pair_moments(df, pairs)
    out = []
    for j, c in enumerate(numeric):
        rs = [pearson(moments[(numeric[i], c)]) for i in range(j)]
        rs = [abs(r) for r in rs if r is not None]
        best = max(rs) if rs else None
        kept = len(numeric) < 2 or best is None or best <= limit
        out.append({"column_name": c, "ordinal": j, "kept": bool(kept), "max_abs_r": best})
    return out


def prune_table(df: DataFrame, records: list[dict]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(r["column_name"], r["ordinal"], r["kept"], r["max_abs_r"]) for r in records],
        "column_name string, ordinal int, kept boolean, max_abs_r double")


def median_stats(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Exact median (mean of the middle two for even counts) and NULL count per column."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"{c}__m") for c in columns],
                 *[F.count_if(F.col(c).isNull()).alias(f"{c}__miss") for c in columns]).first()
    return {c: {"median": row[f"{c}__m"], "n_missing": row[f"{c}__miss"]} for c in columns}


def robust_stats(df: DataFrame, medians: dict[str, dict]) -> dict[str, dict]:
    """Median and quartiles after filling NULLs with the fitted medians; scale = IQR or 1."""
    if not medians:
        return {}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(m["median"]).cast("double")) for c, m in medians.items()}
    row = df.agg(*[F.percentile(v, [0.25, 0.5, 0.75]).alias(c) for c, v in filled.items()]).first()
    out = {}
    for c in medians:
        q = row[c]
        if q is None:
            out[c] = {"median": None, "q25": None, "q75": None, "scale": 1.0}
            continue
        q25, med, q75 = q
        scale = q75 - q25
        out[c] = {"median": med, "q25": q25, "q75": q75, "scale": scale if scale != 0 else 1.0}
    return out


def vocabulary(df: DataFrame, columns: list[str], max_categories: int = MAX_CATEGORIES) -> list[dict]:
    """Level-to-slot vocabulary per categorical column, capped at ``max_categories`` slots.

    Levels are compared exactly and NULL is a level. With more levels than
    the cap, the ``max_categories - 1`` most frequent keep slots (equal counts
    at the cut keep the level later in text order) and the rest share one
    infrequent slot. Slots follow level text ascending, NULL after all text,
    the shared slot last. Level counts are one grouped aggregate; the
    vocabulary itself is bounded by the number of distinct codes.
    """
    if not columns:
        return []
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]))
        .alias("_kv")).select("_kv.*")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name")
    freq = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.desc_nulls_first("level"))
    ranked = counts.select("*", F.count(F.lit(1)).over(w).alias("_levels"), F.row_number().over(freq).alias("_rank"))
    capped = F.col("_levels") > max_categories
    infrequent = capped & (F.col("_rank") >= max_categories)
    ranked = ranked.select("column_name", "level", "n_rows", infrequent.alias("infrequent"), capped.alias("_capped"))
    kept_order = Window.partitionBy("column_name", "infrequent").orderBy(F.asc_nulls_last("level"))
    slot = F.when(F.col("infrequent"), F.lit(max_categories - 1)).otherwise(F.row_number().over(kept_order) - 1)
    rows = ranked.select("column_name", "level", slot.cast("int").alias("slot"), "n_rows", "infrequent").collect()
    return [r.asDict() for r in rows]


def vocabulary_table(df: DataFrame, vocab: list[dict]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(v["column_name"], v["level"], v["slot"], v["n_rows"], v["infrequent"]) for v in vocab],
        "column_name string, level string, slot int, n_rows bigint, infrequent boolean")


def slot_names(numeric: list[str], categorical: list[str], vocab: list[dict]) -> list[tuple[int, str, str]]:
    """(slot, feature name, source column) for every position of the feature vector."""
    out = [(i, f"num__{c}", c) for i, c in enumerate(numeric)]
    for c in categorical:
        width = _block_width(vocab, c)
        names = {}
        for v in vocab:
            if v["column_name"] != c:
                continue
            if v["infrequent"]:
                names[v["slot"]] = f"cat__{c}_infrequent"
            else:
                names[v["slot"]] = f"cat__{c}_{'null' if v['level'] is None else v['level']}"
        for s in range(width):
            out.append((len(out), names[s], c))
    return out


def _block_width(vocab: list[dict], column: str) -> int:
    slots = [v["slot"] for v in vocab if v["column_name"] == column]
    return (max(slots) + 1) if slots else 0


def join_levels(df: DataFrame, column: str, places: list[tuple[str | None, int]], name: str) -> DataFrame:
    """Add the place of each row's level as ``name``: NULL matches the NULL level, unlisted levels get NULL."""
    levels = df.sparkSession.createDataFrame(places, f"_{name} string, {name} int")
    if len(places) <= MAX_BROADCAST_LEVELS:
        levels = F.broadcast(levels)
    return df.join(levels, F.col(column).cast("string").eqNullSafe(F.col(f"_{name}")), "left").drop(f"_{name}")


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns, in order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns, in order",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)
    maxCategories = Param(Params._dummy(), "maxCategories", "slots per categorical column",
                          typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features", maxCategories=MAX_CATEGORIES)


class FlightEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median fill, robust scaling and capped one-hot encoding into one feature vector."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features",
                 maxCategories=MAX_CATEGORIES):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FlightEncoderModel":
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        medians = median_stats(dataset, numeric)
        scales = robust_stats(dataset, medians)
        vocab = vocabulary(dataset, categorical, self.getOrDefault(self.maxCategories))
        stats = {"medians": medians, "scales": scales, "vocabulary": vocab}
        model = FlightEncoderModel(numericCols=numeric, categoricalCols=categorical,
                                   outputCol=self.getOrDefault(self.outputCol), stats=json.dumps(stats))
        return model


class FlightEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoder; its statistics travel as JSON inside the model's parameters."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features", stats="{}",
                 maxCategories=MAX_CATEGORIES):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def slots(self) -> list[tuple[int, str, str]]:
        s = self.fitted()
        return slot_names(self.getOrDefault(self.numericCols), self.getOrDefault(self.categoricalCols),
                          s["vocabulary"])

    def _numbers(self) -> list[Column]:
        """The numeric inputs, median-filled and robust-scaled."""
        s = self.fitted()
        out = []
        for c in self.getOrDefault(self.numericCols):
            med = s["medians"][c]["median"]
            sc = s["scales"][c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double"))
            center = F.lit(sc["median"]).cast("double")
            out.append(((filled - center) / F.lit(float(sc["scale"]))).cast("double"))
        return out

    def _with_slots(self, df: DataFrame, prefix: str) -> tuple[DataFrame, dict[str, int]]:
        """Add each categorical input's slot as a column; returns these columns with the width of their blocks.

        Each level is looked up once per row through a join with that column's vocabulary, broadcast
        unless it is long. NULL matches the NULL level, unseen levels have no slot.
        """
        vocab = self.fitted()["vocabulary"]
        widths = {}
        for k, c in enumerate(self.getOrDefault(self.categoricalCols)):
            width = _block_width(vocab, c)
            if width:
                df = join_levels(df, c, [(v["level"], v["slot"]) for v in vocab if v["column_name"] == c], f"{prefix}_{k}")
                widths[f"{prefix}_{k}"] = width
        return df, widths

    def with_feature_array(self, dataset: DataFrame, name: str = "features") -> DataFrame:
        """Add the feature values as an ``array<double>`` column; levels without a slot give all zeros."""
        df, widths = self._with_slots(dataset, "_enc_slot")
        parts = [F.array(*num)] if (num := self._numbers()) else []
        for slot, width in widths.items():
            before = F.coalesce(F.col(slot), F.lit(width))
            parts += [F.array_repeat(F.lit(0.0), before), F.array_repeat(F.lit(1.0), F.when(before < width, 1).otherwise(0)),
                      F.array_repeat(F.lit(0.0), width - 1 - before)]
        return df.withColumn(name, F.concat(*parts) if parts else F.array().cast("array<double>")).drop(*widths)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputCol)
        df, widths = self._with_slots(dataset, f"_{out}_slot")
        numbers = {f"_{out}_number_{i}": F.coalesce(v, F.lit(0.0)) for i, v in enumerate(self._numbers())}
        # A level without a slot gets the place after the last one, which the one-hot encoder drops.
        df = df.withColumns(numbers | {c: F.coalesce(c, F.lit(w)).cast("double") for c, w in widths.items()})
        blocks = [f"{c}_block" for c in widths]
        if widths:
            ends = df.sparkSession.createDataFrame([tuple(map(float, widths.values()))], [*widths])
            df = OneHotEncoder(inputCols=[*widths], outputCols=blocks, dropLast=True).fit(ends).transform(df)
        # Mostly empty vectors are stored as sparse ones.
        assembler = VectorAssembler(inputCols=[*numbers, *blocks], outputCol=out, handleInvalid="keep")
        # Only the size is stated: trees would split slots marked as binary by category instead of by threshold.
        return (assembler.transform(df).drop(*numbers, *widths, *blocks)
                .withMetadata(out, {"ml_attr": {"num_attrs": len(self.slots())}}))


def class_weights(df: DataFrame, label: str = "is_delayed") -> dict[int, dict]:
    """Balanced weights N / (2 n_class) per label value, from one grouped count."""
    rows = df.groupBy(label).count().collect()
    total = sum(r["count"] for r in rows)
    return {r[label]: {"n": r["count"], "weight": total / (2.0 * r["count"])} for r in rows}


def with_class_weights(df: DataFrame, weights: dict[int, dict], label: str = "is_delayed",
                       weight_col: str = "weight") -> DataFrame:
    """Attach the fitted weight of each row's class."""
    expr = F.lit(None).cast("double")
    for k, v in weights.items():
        expr = F.when(F.col(label) == F.lit(k), F.lit(v["weight"])).otherwise(expr)
    return df.withColumn(weight_col, expr)
