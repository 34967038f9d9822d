"""Profiling of cleaned and enriched flights: rates, summaries, correlations, outliers.

Every statistic over flight rows is one global or grouped aggregate with
map-side partial aggregation, so the shuffle carries one small buffer per
task and group, never the rows themselves. Exact quartiles use ``percentile``,
whose buffer holds one entry per distinct value: right for hours, months,
miles and weather readings; ``approx_numeric_quantiles`` covers columns with
unbounded distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns summarised and correlated by the profile, and those checked for outliers.
SUMMARY_COLUMNS = ("dep_hour", "month", "day_of_week", "DISTANCE", "w_tmax", "w_prcp")
CORRELATION_COLUMNS = SUMMARY_COLUMNS + ("is_delayed",)
OUTLIER_COLUMNS = ("dep_hour", "DISTANCE", "w_tmax", "w_prcp")
APPROX_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)
TOP_CARRIER_COUNT = 12


def _rows_from_structs(df_one_row: DataFrame, structs) -> DataFrame:
    """Turn one aggregated row into several by inlining an array of structs."""
    return df_one_row.select(F.inline(F.array(*structs)))


def class_balance(flights: DataFrame, label: str = "is_delayed") -> DataFrame:
    """Row count and share of each label value."""
    counts = flights.groupBy(F.col(label).alias("is_delayed")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("is_delayed", "n",
                         F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("share"))


def delay_rate_by_hour(flights: DataFrame) -> DataFrame:
    """Share of late flights and flight count per scheduled departure hour, in hour order."""
    return (flights.groupBy(F.floor("dep_hour").cast("int").alias("dep_h"))
            .agg(F.avg("is_delayed").alias("delay_rate"), F.count(F.lit(1)).alias("n_flights"))
            .orderBy("dep_h"))


def peak_delay_hour(flights: DataFrame) -> DataFrame:
    """The hour (floored, clipped to 0-23) with the highest late share; ties to the lower hour."""
    hour = F.least(F.greatest(F.floor("dep_hour"), F.lit(0)), F.lit(23)).cast("int")
    return (flights.groupBy(hour.alias("peak_hour"))
            .agg(F.avg("is_delayed").alias("delay_rate"), F.count(F.lit(1)).alias("n_flights"))
            .orderBy(F.desc("delay_rate"), "peak_hour").limit(1))


def top_carriers(flights: DataFrame, k: int = TOP_CARRIER_COUNT) -> DataFrame:
    """Delay rate of the ``k`` busiest carriers, ranked by delay rate.

    Busiest means most rows, ties by carrier ascending with NULL last; the
    top-k is a bounded ``TakeOrderedAndProject`` over one row per carrier.
    """
    per = (flights.groupBy(F.col("OP_CARRIER").alias("carrier"))
           .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("is_delayed").alias("delay_rate")))
    busiest = per.orderBy(F.desc("n_flights"), F.asc_nulls_last("carrier")).limit(k)
    return busiest.orderBy(F.desc("delay_rate"), F.asc_nulls_last("carrier"))


def numeric_summary(df: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column, NULLs ignored."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75]).alias(f"{c}__q"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__mean").cast("double").alias("mean"),
                        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"),
                        F.col(f"{c}__q")[2].alias("q75"), F.col(f"{c}__max").alias("max_value"))
               for c in columns]
    return _rows_from_structs(one, structs)


def approx_numeric_quantiles(df: DataFrame, columns=SUMMARY_COLUMNS,
                             probabilities=APPROX_PROBABILITIES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most ``n / accuracy``, plus exact counts.

    ``percentile_approx`` keeps a bounded sketch per task, so this scales to
    columns with any number of distinct values.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy).alias(f"{c}__q")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                        F.col(f"{c}__q")[i].alias("value"), F.col(f"{c}__n").alias("n"))
               for c in columns for i, p in enumerate(probabilities)]
    return _rows_from_structs(one, structs)


# Moments of one pair: row count, both means, and the centred sums of xy, xx and yy.
_MOMENTS = ("n", "mean_x", "mean_y", "xy", "xx", "yy")


def _moments(x: np.ndarray, y: np.ndarray) -> tuple:
    """Moments of two columns of equal, positive length; a constant column gets sums of exactly zero."""
    dx, dy = x - x[0], y - y[0]
    mx, my = dx.mean(), dy.mean()
    dx, dy = dx - mx, dy - my
    return len(x), x[0] + mx, y[0] + my, dx @ dy, dx @ dx, dy @ dy


def _merged(a: tuple, b: tuple) -> tuple:
    """Moments over the rows of both parts."""
    n = a[0] + b[0]
    dx, dy, w = b[1] - a[1], b[2] - a[2], a[0] * b[0] / n
    return n, a[1] + dx * b[0] / n, a[2] + dy * b[0] / n, a[3] + b[3] + w * dx * dy, a[4] + b[4] + w * dx * dx, a[5] + b[5] + w * dy * dy


def pair_moments(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], dict]:
    """Row count, sample covariance and variances of each column pair over rows where both are present.

    Each task reads the columns once and sums up all pairs batch by batch, so
    no row is copied per pair. One small record per pair and task is merged at the end.
    """
    if not pairs:
        return {}
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    places = [(columns.index(a), columns.index(b)) for a, b in pairs]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            values = [c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns]
            present = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
            with np.errstate(all="ignore"):
                for k, (i, j) in enumerate(places):
                    both = present[i] & present[j]
                    x, y = (values[i], values[j]) if both.all() else (values[i][both], values[j][both])
                    if len(x):
                        part = _moments(x, y)
                        found[k] = _merged(found[k], part) if k in found else part
        yield pa.RecordBatch.from_pylist([{"pair": k, **dict(zip(_MOMENTS, map(float, m)))} for k, m in found.items()], schema)

    schema = pa.schema([("pair", pa.int32()), *[(name, pa.float64()) for name in _MOMENTS]])
    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(
        sum_up, "pair int, " + ", ".join(f"{name} double" for name in _MOMENTS)).collect()
    total: dict[int, tuple] = {}
    for pair, *part in parts:
        total[pair] = _merged(total[pair], part) if pair in total else tuple(part)
    out = {p: {"n": 0, "cov": None, "vx": None, "vy": None} for p in pairs}
    for k, (n, _, _, xy, xx, yy) in total.items():
        cov, vx, vy = (s / (n - 1) if n > 1 else None for s in (xy, xx, yy))
        out[pairs[k]] = {"n": int(n), "cov": cov, "vx": vx, "vy": vy}
    return out


def pearson(m: dict) -> float | None:
    """Pearson r from pair moments; None below two rows or with zero variance."""
    if m["n"] < 2 or not m["vx"] or not m["vy"] or m["vx"] <= 0 or m["vy"] <= 0 or m["cov"] is None:
        return None
    return m["cov"] / (m["vx"] * m["vy"]) ** 0.5


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, over the rows where both values are present.

    r is NULL below two rows or with zero variance; the diagonal is exactly 1
    otherwise, and r(a, b) equals r(b, a) by construction.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    moments = pair_moments(df, pairs)
    rows = []
    for a in cols:
        for b in cols:
            key = (a, b) if (a, b) in moments else (b, a)
            m = moments[key]
            r = pearson(m)
            if a == b and r is not None:
                r = 1.0
            rows.append((a, b, r, int(m["n"])))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double, n_pairs bigint")


def quartile_fences(df: DataFrame, columns) -> dict[str, dict]:
    """Q1, median, Q3, count and 1.5-IQR fences per column, from one aggregate.

    The result is a handful of numbers per column, fetched to the driver to
    parameterise the second pass.
    """
    row = df.agg(*[F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75]).alias(f"{c}__q")
                   for c in columns],
                 *[F.count(c).alias(f"{c}__n") for c in columns]).first()
    out = {}
    for c in columns:
        q, n = row[f"{c}__q"], row[f"{c}__n"]
        if n == 0 or q is None:
            out[c] = {"n": 0}
            continue
        q1, med, q3 = q
        iqr = q3 - q1
        out[c] = {"n": n, "q1": q1, "median": med, "q3": q3, "iqr": iqr,
                  "low": q1 - 1.5 * iqr, "high": q3 + 1.5 * iqr}
    return out


def iqr_outliers(df: DataFrame, columns=OUTLIER_COLUMNS) -> DataFrame:
    """Values strictly outside the 1.5-IQR fences per column; no rows are removed.

    Columns without values or with IQR <= 0 give no row. Ordered by share
    descending, then column name.
    """
    fences = {c: f for c, f in quartile_fences(df, columns).items() if f["n"] > 0 and f["iqr"] > 0}
    spark = df.sparkSession
    schema = ("column_name string, outliers bigint, total bigint, share double, "
              "lower_fence double, upper_fence double")
    if not fences:
        return spark.createDataFrame([], schema)
    one = df.agg(*[F.count_if((F.col(c) < F.lit(f["low"])) | (F.col(c) > F.lit(f["high"]))).alias(c)
                   for c, f in fences.items()])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("outliers"),
                        F.lit(f["n"]).cast("bigint").alias("total"),
                        (F.col(c) / F.lit(float(f["n"]))).alias("share"),
                        F.lit(f["low"]).cast("double").alias("lower_fence"),
                        F.lit(f["high"]).cast("double").alias("upper_fence"))
               for c, f in fences.items()]
    return _rows_from_structs(one, structs).orderBy(F.desc("share"), "column_name")


def unpivot_features(df: DataFrame, columns=OUTLIER_COLUMNS) -> DataFrame:
    """Long form (feature, value) of the given columns, one row per present value."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], list(columns), "feature", "value")
            .filter(F.col("value").isNotNull()))


def boxplot_stats(df: DataFrame, columns=OUTLIER_COLUMNS) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and outlier counts.

    Computed on the wide rows, which is the same as grouping the long form by
    feature but needs no explode. IQR 0 still gives a row.
    """
    fences = {c: f for c, f in quartile_fences(df, columns).items() if f["n"] > 0}
    schema = ("feature string, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, n_outliers bigint")
    if not fences:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for c, f in fences.items():
        v = F.col(c).cast("double")
        aggs += [F.min(F.when(v >= F.lit(f["low"]), v)).alias(f"{c}__lo"),
                 F.max(F.when(v <= F.lit(f["high"]), v)).alias(f"{c}__hi"),
                 F.count_if((v < F.lit(f["low"])) | (v > F.lit(f["high"]))).alias(f"{c}__out")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.lit(f["q1"]).cast("double").alias("q1"),
                        F.lit(f["median"]).cast("double").alias("median"),
                        F.lit(f["q3"]).cast("double").alias("q3"),
                        F.col(f"{c}__lo").alias("whisker_low"), F.col(f"{c}__hi").alias("whisker_high"),
                        F.col(f"{c}__out").alias("n_outliers"))
               for c, f in fences.items()]
    return _rows_from_structs(one, structs)


def sort_by_time(flights: DataFrame, order_candidates=("FL_DATE", "DEP_TIME", "ARR_TIME"),
                 tie_columns=("source_file", "line_no")) -> DataFrame:
    """Rows numbered 1..N by the first existing time column (NULLs last), then file order.

    The sort is a range-partitioned global sort. Positions come from per-task
    row counts turned into offsets over a table of one row per task, so no
    window ever sees more than one sorted partition. The sorted rows are
    checkpointed first, so counts and positions read the same partitions.
    Copies of a row are told apart by where they were read, so that the sort
    can deal a row that is repeated very often over several tasks.
    """
    from latewing.session import cut_lineage

    keys = [c for c in order_candidates if c in flights.columns][:1]
    order = [F.asc_nulls_last(k) for k in keys] + [F.asc_nulls_last(c) for c in tie_columns]
    placed = flights.withColumn("_read_at", F.monotonically_increasing_id())
    sorted_rows = cut_lineage(placed.orderBy(*order, "_read_at").drop("_read_at").select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    # The offset table has one row per partition, a bound fixed by the plan.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out_cols = [c for c in flights.columns]
    return numbered.select((F.col("_off") + within + 1).alias("pos"), *out_cols)


# Reference SQL (DuckDB dialect) over the stored flight tables; each builds on
# the cleaning CTEs of ``latewing.operators.clean``.
def _with_clean(body: str) -> str:
    from latewing.operators.clean import CLEAN_FLIGHTS_CTE_SQL
    return "WITH " + CLEAN_FLIGHTS_CTE_SQL + "\n" + body


CLASS_BALANCE_SQL = _with_clean("""
SELECT is_delayed, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY is_delayed""")

DELAY_RATE_BY_HOUR_SQL = _with_clean("""
SELECT CAST(floor(dep_hour) AS INTEGER) AS dep_h, avg(is_delayed) AS delay_rate, count(*) AS n_flights
FROM clean GROUP BY 1 ORDER BY 1""")

PEAK_DELAY_HOUR_SQL = _with_clean("""
SELECT CAST(least(greatest(floor(dep_hour), 0), 23) AS INTEGER) AS peak_hour, avg(is_delayed) AS delay_rate,
       count(*) AS n_flights
FROM clean GROUP BY 1 ORDER BY delay_rate DESC, peak_hour LIMIT 1""")

TOP_CARRIERS_SQL = _with_clean("""
SELECT * FROM (
  SELECT OP_CARRIER AS carrier, count(*) AS n_flights, avg(is_delayed) AS delay_rate
  FROM clean GROUP BY 1 ORDER BY n_flights DESC, carrier ASC NULLS LAST LIMIT 12)""")

SORT_BY_TIME_SQL = _with_clean("""
SELECT row_number() OVER (ORDER BY FL_DATE ASC NULLS LAST, source_file, line_no) AS pos,
       source_file, line_no, FL_DATE FROM clean""")


def _with_enriched(body: str) -> str:
    from latewing.operators.weather import ENRICHED_CTE_SQL
    return "WITH " + ENRICHED_CTE_SQL + "\n" + body


NUMERIC_SUMMARY_SQL = _with_enriched("\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min_value, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max_value FROM enriched""" for c in SUMMARY_COLUMNS))

CORRELATION_MATRIX_SQL = _with_enriched("""
, long AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM enriched "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS) + """)
SELECT a, b,
  CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL
       WHEN a = b THEN 1.0 ELSE corr(x, y) END AS r,
  count(*) AS n_pairs
FROM long GROUP BY a, b
UNION ALL
SELECT a, b, NULL, 0 FROM (SELECT * FROM (VALUES """ + ", ".join(
    f"('{a}', '{b}')" for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS) + """) t(a, b))
WHERE (a, b) NOT IN (SELECT (a, b) FROM long)""")

_FENCES = """
, vals AS (""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM enriched WHERE {c} IS NOT NULL"
                                       for c in OUTLIER_COLUMNS) + """),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, count(*) AS total FROM vals GROUP BY feature),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

IQR_OUTLIERS_SQL = _with_enriched(_FENCES + """
SELECT f.feature AS column_name, count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers,
  f.total AS total, count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) / f.total AS share,
  f.lo AS lower_fence, f.hi AS upper_fence
FROM vals v JOIN f USING (feature) WHERE f.iqr > 0
GROUP BY f.feature, f.total, f.lo, f.hi""")

BOXPLOT_STATS_SQL = _with_enriched(_FENCES + """
SELECT f.feature, f.q1, f.median, f.q3, min(v.value) FILTER (WHERE v.value >= f.lo) AS whisker_low,
  max(v.value) FILTER (WHERE v.value <= f.hi) AS whisker_high,
  count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
FROM vals v JOIN f USING (feature) GROUP BY f.feature, f.q1, f.median, f.q3""")

UNPIVOT_FEATURES_SQL = _with_enriched(_FENCES + "\nSELECT feature, value FROM vals")
