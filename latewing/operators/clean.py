"""From raw on-time rows to operated flights with parsed values and labels.

Cleaning is one narrow stage: every rule is a Column expression, so Spark
fuses parsing, filtering and feature derivation into a single pass with no
shuffle. ``cleaning_rejects`` applies the same rules in reverse and names the
first one each dropped row fails, so the two outputs account for every input
row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.parsing import (
    cyclic_hour, day_of_week_monday0, delay_label, flag_is_zero, hhmm_to_hour,
    hour_of_hhmm, parse_flight_date, parse_number, trim_edges,
)

CLEAN_COLUMNS = (
    "source_file", "line_no", "FL_DATE", "OP_CARRIER", "ORIGIN", "DEST",
    "ARR_DELAY", "DISTANCE", "dep_hour", "dep_hour_sin", "dep_hour_cos",
    "month", "day_of_week", "is_delayed",
)


def _parsed(raw: DataFrame) -> DataFrame:
    """The raw rows with their parsed values.

    ``inline`` keeps the optimizer from copying the parsing into each filter and column that uses a value.
    """
    values = F.struct(
        parse_number("ARR_DELAY").alias("_delay"),
        parse_number("DISTANCE").alias("_distance"),
        parse_flight_date("FL_DATE").alias("_date"),
        parse_number("CRS_DEP_TIME").alias("_time"),
        flag_is_zero("CANCELLED").alias("_not_cancelled"),
        flag_is_zero("DIVERTED").alias("_not_diverted"),
    )
    return raw.select("*", F.inline(F.array(values))).withColumn("_hour", hour_of_hhmm("_time"))


def _keep(p: DataFrame):
    return (F.col("_not_cancelled") & F.col("_not_diverted") & F.col("_delay").isNotNull()
            & F.col("_date").isNotNull() & F.col("_hour").isNotNull())


def clean_flights(raw: DataFrame) -> DataFrame:
    """Operated flights with parsed delay, distance, date, hour features and the late label.

    Kept: not cancelled, not diverted (missing flags count as 0), a delay, a
    parseable date and a valid scheduled hour. Codes lose edge white space
    only; a NULL code stays NULL and keeps its row. Missing distance stays NULL.
    """
    p = _parsed(raw).filter(_keep(raw))
    sin_h, cos_h = cyclic_hour("_hour")
    return p.select(
        "source_file", "line_no",
        F.col("_date").alias("FL_DATE"),
        trim_edges("OP_CARRIER").alias("OP_CARRIER"),
        trim_edges("ORIGIN").alias("ORIGIN"),
        trim_edges("DEST").alias("DEST"),
        F.col("_delay").alias("ARR_DELAY"),
        F.col("_distance").alias("DISTANCE"),
        F.col("_hour").alias("dep_hour"),
        sin_h.alias("dep_hour_sin"),
        cos_h.alias("dep_hour_cos"),
        F.month("_date").cast("int").alias("month"),
        day_of_week_monday0("_date").alias("day_of_week"),
        delay_label("_delay").alias("is_delayed"),
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it fails."""
    reason = (F.when(~F.col("_not_cancelled"), "cancelled")
              .when(~F.col("_not_diverted"), "diverted")
              .when(F.col("_delay").isNull(), "no_delay")
              .when(F.col("_date").isNull(), "bad_date")
              .when(F.col("_hour").isNull(), "bad_time"))
    return (_parsed(raw)
            .select("source_file", "line_no", reason.alias("reason"),
                    F.col("FL_DATE").alias("raw_date"),
                    F.col("CRS_DEP_TIME").alias("raw_dep_time"),
                    F.col("ARR_DELAY").alias("raw_delay"))
            .filter(F.col("reason").isNotNull()))


def dep_time_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct scheduled-departure text (NULL once) with its hour and row count.

    The count is a partial aggregation, so a text repeated on most rows
    collapses on the map side before the shuffle.
    """
    return (raw.groupBy(F.col("CRS_DEP_TIME").alias("raw_time")).count()
            .select("raw_time", hhmm_to_hour("raw_time").alias("dep_hour"),
                    F.col("count").alias("n_rows")))


# Reference SQL (DuckDB dialect) for the raw union and cleaning, over the two
# stored flight tables. Other reference queries build on these CTEs.
RAW_FLIGHTS_SQL = """
raw AS (
  SELECT source_file, line_no, FL_DATE, OP_CARRIER, ORIGIN, DEST, CRS_DEP_TIME,
         ARR_DELAY, CANCELLED, DIVERTED, DISTANCE
  FROM flight_records
  UNION ALL
  SELECT source_file, line_no, FlightDate, Reporting_Airline, Origin, Dest, CRSDepTime,
         ArrDelay, Cancelled, Diverted, Distance
  FROM flight_records_legacy
)"""

CLEAN_FLIGHTS_CTE_SQL = RAW_FLIGHTS_SQL + """,
parsed AS (
  SELECT *,
    CASE WHEN isnan(TRY_CAST(ARR_DELAY AS DOUBLE)) THEN NULL ELSE TRY_CAST(ARR_DELAY AS DOUBLE) END AS d_delay,
    CASE WHEN isnan(TRY_CAST(DISTANCE AS DOUBLE)) THEN NULL ELSE TRY_CAST(DISTANCE AS DOUBLE) END AS d_dist,
    CASE WHEN isnan(TRY_CAST(CRS_DEP_TIME AS DOUBLE)) THEN NULL ELSE TRY_CAST(CRS_DEP_TIME AS DOUBLE) END AS d_time,
    coalesce(CASE WHEN isnan(TRY_CAST(CANCELLED AS DOUBLE)) THEN NULL ELSE TRY_CAST(CANCELLED AS DOUBLE) END, 0) AS d_canc,
    coalesce(CASE WHEN isnan(TRY_CAST(DIVERTED AS DOUBLE)) THEN NULL ELSE TRY_CAST(DIVERTED AS DOUBLE) END, 0) AS d_div,
    CAST(coalesce(
      CASE WHEN regexp_full_match(FL_DATE, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(FL_DATE, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(FL_DATE, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2} [AaPp][Mm]')
           THEN try_strptime(FL_DATE, '%m/%d/%Y %I:%M:%S %p') END) AS DATE) AS d_date
  FROM raw
),
timed AS (
  SELECT *,
    CASE WHEN d_time > -1 AND d_time < 2400 AND CAST(trunc(d_time) AS INTEGER) % 100 <= 59
         THEN floor(CAST(trunc(d_time) AS INTEGER) / 100) + (CAST(trunc(d_time) AS INTEGER) % 100) / 60.0
    END AS d_hour
  FROM parsed
),
clean AS (
  SELECT source_file, line_no, d_date AS FL_DATE,
    regexp_replace(OP_CARRIER, '^\\s+|\\s+$', '', 'g') AS OP_CARRIER,
    regexp_replace(ORIGIN, '^\\s+|\\s+$', '', 'g') AS ORIGIN,
    regexp_replace(DEST, '^\\s+|\\s+$', '', 'g') AS DEST,
    d_delay AS ARR_DELAY, d_dist AS DISTANCE, d_hour AS dep_hour,
    sin(2 * pi() * d_hour / 24) AS dep_hour_sin, cos(2 * pi() * d_hour / 24) AS dep_hour_cos,
    CAST(month(d_date) AS INTEGER) AS month, CAST(isodow(d_date) - 1 AS INTEGER) AS day_of_week,
    CASE WHEN d_delay > 15 THEN 1 ELSE 0 END AS is_delayed
  FROM timed
  WHERE d_canc = 0 AND d_div = 0 AND d_delay IS NOT NULL AND d_date IS NOT NULL AND d_hour IS NOT NULL
)"""

CLEAN_FLIGHTS_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + "\nSELECT * FROM clean"

CLEANING_REJECTS_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + """
SELECT source_file, line_no,
  CASE WHEN d_canc <> 0 THEN 'cancelled' WHEN d_div <> 0 THEN 'diverted'
       WHEN d_delay IS NULL THEN 'no_delay' WHEN d_date IS NULL THEN 'bad_date'
       ELSE 'bad_time' END AS reason,
  FL_DATE AS raw_date, CRS_DEP_TIME AS raw_dep_time, ARR_DELAY AS raw_delay
FROM timed
WHERE NOT (d_canc = 0 AND d_div = 0 AND d_delay IS NOT NULL AND d_date IS NOT NULL AND d_hour IS NOT NULL)"""

DEP_TIME_PARSE_SQL = "WITH " + CLEAN_FLIGHTS_CTE_SQL + """
SELECT CRS_DEP_TIME AS raw_time, any_value(d_hour) AS dep_hour, count(*) AS n_rows
FROM timed GROUP BY CRS_DEP_TIME"""
